"""Read the change feed as a stream and load order lines, facts and customers from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.maintenance.dimensions import first_free_key
from starloom.maintenance.feed import EVENT_ORDER, deciding_events, filter_inserts
from starloom.operators.dedup import keep_first
from starloom.operators.lookup import prefilter_lookup_table
from starloom.operators.ordering import add_row_numbers
from starloom.plans.dimensions import (
    FIRST_SEEN,
    find_members,
    align_to_stored_dimension,
)
from starloom.plans.facts import build_fact, keys_by_natural_key
from starloom.plans.model import Tables
from starloom.retail.model import (
    CALENDAR,
    CUSTOMER,
    EXPORT,
    SALES_STAR,
    parse_line_date,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import StagedChange, Snapshot
from starloom.streaming.batches import StreamTarget, deduplicate_events, start_stream
from starloom.streaming.keyed import KeyedTable

FEED_SCHEMA = (
    "event_id long, op string, changed_at timestamp_ntz, sent_at timestamp_ntz, row_id long, "
    + ", ".join(
        f"{field.name} {'string' if field.kind == 'date' else field.kind}"
        for field in EXPORT.fields
    )
)

STREAMED_FACTS = "streamed_facts"
CUSTOMER_OBSERVATIONS = "customer_sightings"

# Deletes are kept as tombstones, so that a late-arriving older event cannot restore a deleted line.
LINE_EVENTS = KeyedTable("line_events", "row_id", deciding_events)

# Feed dates extend past the calendar dimension, so streamed facts store dates instead of calendar keys.
_STREAMED_STAR = replace(
    SALES_STAR,
    fact=STREAMED_FACTS,
    links=tuple(link for link in SALES_STAR.links if link.dimension != CALENDAR),
)


def read_feed(
    spark: SparkSession, input_path: str, max_bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read Parquet files arriving in a folder as an event stream. A backlog is processed in size-limited batches."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch)
        .parquet(input_path)
    )


def track_lines(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Apply inserts, updates and deletes, which may arrive out of order. Read the result with `current_lines`."""
    return start_stream(feed.drop("sent_at"), target, LINE_EVENTS.upsert)


def current_lines(tables: Snapshot) -> DataFrame:
    """Return the latest state of each order line, excluding deleted lines."""
    active_df = LINE_EVENTS.read(tables).where(F.col("op") != "delete")
    return active_df.select("row_id", "event_id", "changed_at", *EXPORT.names)


def load_facts(
    feed: DataFrame, target: StreamTarget, dimensions: Tables | None = None
) -> StreamingQuery:
    """Append one fact per inserted line to `STREAMED_FACTS`, ignoring duplicate deliveries.

    Surrogate keys are looked up in ``dimensions`` if given, otherwise in the target's dimensions as of each batch. If
    several members match, the lowest key is used.
    """

    def append_facts(change: StagedChange, batch: DataFrame) -> None:
        dates = {
            "fecha_orden": parse_line_date("order_date"),
            "fecha_envio": parse_line_date("ship_date"),
        }
        lines_df = deduplicate_events(change, STREAMED_FACTS, batch).withColumns(dates)
        dim_tables = change if dimensions is None else dimensions
        facts_df = build_fact(
            lines_df,
            _STREAMED_STAR,
            dim_tables,
            on_repeated_key="lowest",
            keep=["event_id", *dates],
        )
        change.append(STREAMED_FACTS, facts_df)

    inserts_df = filter_inserts(feed).select(
        "event_id", "sent_at", *SALES_STAR.source_columns(SALES_STAR.fact)
    )
    return start_stream(inserts_df, target, append_facts)


def grow_customers(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Add new customers from the feed to the target's customer dimension, assigning stable surrogate keys.

    A new customer's attributes come from its earliest event, tracked in `CUSTOMER_OBSERVATIONS`. New members are
    appended. A late-arriving earlier event with different attributes rewrites only the folder containing that member.
    """
    events_df = feed.where(F.col("op").isin("insert", "update")).withColumn(
        "event", F.struct(*EVENT_ORDER)
    )
    return start_stream(
        events_df.select("event", *CUSTOMER.sources.values()), target, _upsert_customers
    )


def added_customers(tables: Snapshot) -> DataFrame:
    """Return the customers added by `grow_customers`, with the timestamp of their earliest event."""
    first_seen_df = (
        tables[CUSTOMER_OBSERVATIONS]
        .groupBy(CUSTOMER.key)
        .agg(F.min("event.changed_at").alias("first_seen_at"))
    )
    return tables[CUSTOMER.table].join(first_seen_df, CUSTOMER.key)


def _upsert_customers(change: StagedChange, batch: DataFrame) -> None:
    key = CUSTOMER.key
    dimension_df = change[CUSTOMER.table]
    incoming_df = materialize(
        find_members(batch, replace(SALES_STAR, position="event"), CUSTOMER)
    )
    existing_df = prefilter_lookup_table(dimension_df, ["cliente_ID"], incoming_df)
    key_lookup_df = keys_by_natural_key(existing_df, CUSTOMER).withColumnRenamed(
        "cliente_ID", "stored_id"
    )
    joined_df = incoming_df.join(
        key_lookup_df, F.equal_null("cliente_ID", "stored_id"), "left"
    )
    members_df = materialize(
        joined_df.select(*CUSTOMER.columns, F.col(FIRST_SEEN).alias("event"))
    )
    unmatched_df = members_df.where(F.isnull(key)).drop(key)
    new_members_df = add_row_numbers(
        unmatched_df, ["event"], key, first_free_key(dimension_df, CUSTOMER, change)
    )
    change.append(
        CUSTOMER.table,
        align_to_stored_dimension(
            dimension_df, new_members_df.select(*CUSTOMER.columns)
        ),
    )

    new_observations_df = new_members_df.select(key, "event")
    if (observations_df := change.get(CUSTOMER_OBSERVATIONS)) is not None:
        observations_df = prefilter_lookup_table(observations_df, [key], members_df)
        earliest_df = keep_first(observations_df, [key], ["event"]).withColumnRenamed(
            "event", "earliest"
        )
        late_arrivals_df = materialize(
            members_df.join(earliest_df, key).where("event < earliest")
        )
        _correct_customers(change, late_arrivals_df.select(*CUSTOMER.columns))
        new_observations_df = new_observations_df.union(
            late_arrivals_df.select(key, "event")
        )
    change.append(CUSTOMER_OBSERVATIONS, new_observations_df)


def _correct_customers(change: StagedChange, corrections_df: DataFrame) -> None:
    dimension_df = change[CUSTOMER.table]
    existing_df = prefilter_lookup_table(
        dimension_df, [CUSTOMER.key], corrections_df
    ).select(*CUSTOMER.columns)
    if not corrections_df.subtract(existing_df).isEmpty():
        change.replace_rows(
            CUSTOMER.table,
            align_to_stored_dimension(dimension_df, corrections_df),
            CUSTOMER.key,
        )
