"""Definitions of the sales export layout and the star schema built from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column

from starloom.functions.dates import parse_date
from starloom.plans.model import Calendar, Dimension, Link, StarModel
from starloom.sources.csv_files import Field, Layout

LINE_DATE_STYLE = "m-d-y"
MISSING_POSTAL_CODE = "N/A"

# The export's 23 required CSV headers, with their target column names and types.
EXPORT = Layout(
    (
        Field("Order ID", "order_id"),
        Field("Order Date", "order_date", "date"),
        Field("Ship Date", "ship_date", "date"),
        Field("Ship Mode", "ship_mode"),
        Field("Order Priority", "order_priority"),
        Field("Customer ID", "customer_id"),
        Field("Customer Name", "customer_name"),
        Field("Segment", "segment"),
        Field("Product ID", "product_id"),
        Field("Product Name", "product_name"),
        Field("Category", "category"),
        Field("Sub-Category", "sub_category"),
        Field("Region", "region"),
        Field("Country", "country"),
        Field("State", "state"),
        Field("City", "city"),
        Field("Market", "market"),
        Field("Postal Code", "postal_code"),
        Field("Sales", "sales", "double"),
        Field("Quantity", "quantity", "long"),
        Field("Discount", "discount", "double"),
        Field("Profit", "profit", "double"),
        Field("Shipping Cost", "shipping_cost", "double"),
    )
)
# Export line tables store dates as unvalidated strings.
TEXT_COLUMNS = EXPORT.names_of("string", "date")
NUMBER_COLUMNS = EXPORT.names_of("long", "double")

# Downstream consumers depend on these exact table and column names, including the misspelled "desceunto".
PRODUCT = Dimension(
    "d_producto",
    key="id_producto",
    natural_key={"producto_ID": "product_id"},
    attributes={
        "nombre": "product_name",
        "categoria": "category",
        "subcategoria": "sub_category",
    },
)
CUSTOMER = Dimension(
    "d_cliente",
    key="id_cliente",
    natural_key={"cliente_ID": "customer_id"},
    attributes={"nombre": "customer_name", "segmento": "segment"},
)
GEOGRAPHY = Dimension(
    "d_ubic_geo",
    key="id_ubicGeografica",
    natural_key={
        "region": "region",
        "pais": "country",
        "estado": "state",
        "ciudad": "city",
        "mercado": "market",
        "codigo_postal": "postal_code",
    },
    placeholders={"codigo_postal": MISSING_POSTAL_CODE},
)
ORDER_DETAIL = Dimension(
    "d_detalle_orden",
    key="id_detalle_orden",
    natural_key={"modo_envio": "ship_mode", "prioridad": "order_priority"},
)
CALENDAR = Calendar(
    "d_tiempo",
    key="id_tiempo",
    day="fecha_completa",
    attributes={
        "anio": "year",
        "mes": "month",
        "dia": "day",
        "mes_nombre": "month_name",
    },
    text_style=LINE_DATE_STYLE,
)
SALES_STAR = StarModel(
    fact="h_ventas",
    position="row_id",
    links=(
        Link("order_date", "id_fecha_orden", CALENDAR),
        Link("ship_date", "id_fecha_envio", CALENDAR),
        Link("product", "id_producto", PRODUCT),
        Link("customer", "id_cliente", CUSTOMER),
        Link("order_detail", "id_detalle_orden", ORDER_DETAIL),
        Link("geography", "id_ubicGeografica", GEOGRAPHY),
    ),
    carried={
        "orden_ID": "order_id",
        "monto_ventas": "sales",
        "cantidad": "quantity",
        "desceunto": "discount",
        "ganancia": "profit",
        "costo_envio": "shipping_cost",
    },
)
SALES = SALES_STAR.fact

# Variant for loading from change events, where rows are identified by event_id instead of row_id.
SALES_STAR_BY_EVENT = replace(SALES_STAR, position="event_id")


def parse_line_date(text: Column | str) -> Column:
    """Parse an order line's month-day-year string as a date, returning null for invalid or malformed values."""
    return parse_date(text, LINE_DATE_STYLE)
