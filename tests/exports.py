"""A synthetic six-record export and its expected star schema tables, computed by hand."""

from datetime import date

from starloom.retail.model import EXPORT, SALES_STAR
from tests.support import collect_sorted_rows

HEADER = ",".join(["Note", *EXPORT.headers])
LINES = [
    'r1,O-1,03-04-2014,03-07-2014,Air,High,C-9,José Núñez,Retail,P-9,"Desk, 48""",Furniture,Tables,'
    "East,US,Vermont,Burlington,AMER,05408,100.5,2,0.0,20.25,5.0",
    "r2,O-1,03-04-2014,03-07-2014,Air,High,C-9,J. Núñez,Trade,P-1,,Office,Paper,"
    "East,US,Vermont,Burlington,AMER,5408,10.0,1,0.1,-1.5,1.0",
    "r3,O-2,12-31-2013,03-04-2014,Ground,Low,C-2,Zoë,Trade,P-1,Pad,Office,Paper,"
    "South,Brazil,São Paulo,São Paulo,LATAM,,30.0,3,0.2,4.0,2.5",
    "r4,O-2,12-31-2013,03-04-2014,Ground,Low,C-2,Zoë,Trade,P-1,Pad,Office,Paper,"
    "South,Brazil,São Paulo,São Paulo,LATAM,,30.0,3,0.2,4.0,2.5",
    "r5,O-3,02-29-2012,,,Low,,Anon,Retail,P-9,Desk v2,Furniture,Tables,"
    "South,NA,Khomas,Windhoek,EMEA,,50.0,1,0.0,5.0,0.0",
    'r6,O-4,12-31-2013,01-02-2014,,Low,,Other,Trade,P-5,"Pen\nset",Office,Art,'
    "South,,Khomas,Windhoek,EMEA,N/A,2.0,4,0.5,-0.5,0.25",
]

EXPECTED_STAR = {
    "d_producto": [
        (1, "P-9", 'Desk, 48"', "Furniture", "Tables"),
        (2, "P-1", None, "Office", "Paper"),
        (3, "P-5", "Pen\nset", "Office", "Art"),
    ],
    "d_cliente": [
        (1, "C-9", "José Núñez", "Retail"),
        (2, "C-2", "Zoë", "Trade"),
        (3, None, "Anon", "Retail"),
    ],
    "d_ubic_geo": [
        (1, "East", "US", "Vermont", "Burlington", "AMER", "05408"),
        (2, "East", "US", "Vermont", "Burlington", "AMER", "5408"),
        (3, "South", "Brazil", "São Paulo", "São Paulo", "LATAM", "N/A"),
        (4, "South", None, "Khomas", "Windhoek", "EMEA", "N/A"),
    ],
    "d_detalle_orden": [(1, "Air", "High"), (2, "Ground", "Low"), (3, None, "Low")],
    "d_tiempo": [
        (1, date(2012, 2, 29), 2012, 2, 29, "February"),
        (2, date(2013, 12, 31), 2013, 12, 31, "December"),
        (3, date(2014, 1, 2), 2014, 1, 2, "January"),
        (4, date(2014, 3, 4), 2014, 3, 4, "March"),
        (5, date(2014, 3, 7), 2014, 3, 7, "March"),
    ],
    "h_ventas": [
        (1, None, 1, 3, 3, 4, "O-3", 50.0, 1, 0.0, 5.0, 0.0),
        (2, 3, 3, 3, 3, 4, "O-4", 2.0, 4, 0.5, -0.5, 0.25),
        (2, 4, 2, 2, 2, 3, "O-2", 30.0, 3, 0.2, 4.0, 2.5),
        (2, 4, 2, 2, 2, 3, "O-2", 30.0, 3, 0.2, 4.0, 2.5),
        (4, 5, 1, 1, 1, 1, "O-1", 100.5, 2, 0.0, 20.25, 5.0),
        (4, 5, 2, 1, 1, 2, "O-1", 10.0, 1, 0.1, -1.5, 1.0),
    ],
}

# A dimensional model for a source unrelated to sales.
VISITS_MODEL = {
    "fact": "visits",
    "position": "line",
    "dimensions": [
        {
            "table": "shops",
            "key": "shop_key",
            "natural_key": {"shop": "Shop"},
            "attributes": {"town": "Home Town"},
        }
    ],
    "calendars": [
        {
            "table": "days",
            "key": "day_key",
            "day": "day",
            "attributes": {"weekday": "iso_weekday"},
        }
    ],
    "links": [
        {"role": "shop", "foreign_key": "shop_key", "dimension": "shops"},
        {"role": "Seen", "foreign_key": "seen_key", "dimension": "days"},
    ],
    "carried": {"guests": "Guests", "width": "Width"},
    "numbers": {"Width": "double"},
}


def write_export(path, lines=LINES, header=HEADER, line_end="\n"):
    """Write a Latin-1 CSV file and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        "".join(line + line_end for line in [header, *lines]).encode("latin-1")
    )
    return str(path)


def read_published_star(warehouse):
    """Return the sorted rows of all six star schema tables, keyed by table name."""
    tables = warehouse.snapshot()
    return {name: collect_sorted_rows(tables[name]) for name in SALES_STAR.tables}
