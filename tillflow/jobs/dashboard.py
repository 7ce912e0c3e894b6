"""Dashboard backend: six JSON documents that any static web server can serve."""

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    negative,
    posexplode,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from tillflow.distributed.joins import union_all
from tillflow.functions.columns import all_not_null
from tillflow.functions.display import json_value
from tillflow.functions.money import euros_or_zero
from tillflow.operators import dashboard
from tillflow.operators.totals import aggregate_by_label
from tillflow.sources.archive import scan_existing_archive
from tillflow.sources.files import Location
from tillflow.workspace import materialize

# Maps each chart to its dimension, followed by the keys of its JSON arrays.
_CHARTS = {
    "categories": ("category", "labels", "revenue", "transactions"),
    "cities": ("city", "labels", "revenue"),
    "payments": ("payment_method", "labels", "transactions", "revenue"),
}
_LIST_PANELS = ("top-transactions", "recent-transactions")
# One slot per chart array, list panel and stats object, in write order.
_SLOTS = (
    *((name, key) for name, (_, *keys) in _CHARTS.items() for key in keys),
    *_LIST_PANELS,
    "stats",
)
_NUMERIC_FIELDS = (
    *dashboard.KPI_COLUMNS,
    "revenue",
    "transactions",
    "amount",
    "quantity",
)


def publish_dashboard(spark: SparkSession, archive: str, output: str) -> None:
    """Write ``<document>.json`` for each panel from a single snapshot of the archive.

    Raises :class:`NoDataYet` if the archive has no files.
    """
    transactions = scan_existing_archive(spark, archive)
    users = transactions.filter(all_not_null("user_id")).select("user_id").distinct()
    write_documents(
        output,
        materialize(aggregate_by_label(transactions)),
        users.select(lit(1).alias("users")),
        dashboard.build_top_transactions_panel(transactions),
        dashboard.recent_transactions(transactions),
    )


def write_documents(
    output: str,
    label_totals: DataFrame,
    user_counts: DataFrame,
    *list_panels: DataFrame,
) -> None:
    """Write the documents from materialized label totals, user counts and the two ranked lists.

    Executors serialize and sort the values, which are streamed to files one partition at a time,
    so a chart may have any number of labels. No file is replaced until all six are fully staged.
    """
    stats = dashboard.compute_kpis_from_totals(label_totals, user_counts).withColumn(
        "rank", lit(1)
    )
    panels = zip((*_LIST_PANELS, "stats"), (*list_panels, stats), strict=True)
    values = union_all(
        [
            _render_chart_values(label_totals),
            *(_render_records(*panel) for panel in panels),
        ]
    )
    if label_totals.rdd.getNumPartitions() <= 1:
        # Small inputs need no distributed sort, whose sampling pass would render everything twice.
        values = values.repartition(1)
    rows = (
        values.orderBy("slot", "place", "label")
        .select("slot", "text")
        .toLocalIterator()
    )
    # Add a placeholder per slot so that empty arrays still produce a group.
    placeholders = ((slot, None) for slot in range(len(_SLOTS)))
    groups = groupby(heapq.merge(placeholders, rows, key=itemgetter(0)), itemgetter(0))
    slots = (_with_commas(text for _, text in group if text) for _, group in groups)

    output_dir = Location(label_totals.sparkSession, output)
    files = {
        name: output_dir / f"{name}.json" for name in (*_CHARTS, *_LIST_PANELS, "stats")
    }
    staged_files = [
        file.draft_text(_render_document(name, slots)) for name, file in files.items()
    ]
    for file, staged_file in zip(files.values(), staged_files):
        file.replace_by(staged_file)


def read_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """Read the published documents as one row per value, to validate or compare snapshots."""
    documents = spark.read.text(output, wholetext=True, pathGlobFilter="*.json").select(
        substring_index("_metadata.file_name", ".", 1).alias("document"), "value"
    )
    # Normalize every document to a list of objects with array values, so they share one schema.
    objects = from_json("value", "array<map<string, string>>")
    objects = coalesce(objects, F.array(from_json("value", "map<string, string>")))
    is_chart = col("document").isin(*_CHARTS)
    is_number = col("field").isin(*_NUMERIC_FIELDS)
    array = from_json("content", "array<string>")
    scalars = when(is_chart, array).otherwise(F.array("content"))
    return (
        documents.select("document", posexplode(objects).alias("record", "fields"))
        .select("document", "record", explode("fields").alias("field", "content"))
        .select(
            "document",
            "record",
            "field",
            posexplode(scalars).alias("element", "scalar"),
        )
        .select(
            "document",
            "field",
            (col("record") + col("element") + 1).alias("item"),
            when(~is_number, col("scalar")).alias("text_value"),
            when(is_number, col("scalar").try_cast("double")).alias("number_value"),
        )
    )


def _render_chart_values(label_totals: DataFrame) -> DataFrame:
    dimension = col("dimension")
    arrays = {
        "labels": "label",
        "revenue": euros_or_zero(),
        "transactions": "identified",
    }
    json_columns = {
        key: json_value(value).alias("text") for key, value in arrays.items()
    }
    values = [
        when(
            dimension == chart_dimension,
            struct(_slot_index((name, key)), json_columns[key]),
        )
        for name, (chart_dimension, *keys) in _CHARTS.items()
        for key in keys
    ]
    measure = when(dimension == "payment_method", col("identified")).otherwise(
        col("cents")
    )
    sort_key = negative(zeroifnull(measure)).alias("place")
    labeled = label_totals.filter(all_not_null("label"))
    return labeled.select(sort_key, "label", inline(array_compact(F.array(values))))


def _render_records(name: str, panel: DataFrame) -> DataFrame:
    return panel.select(
        col("rank").alias("place"),
        lit("").alias("label"),
        _slot_index(name),
        json_value(struct(*panel.drop("rank").columns)).alias("text"),
    )


def _slot_index(slot: str | tuple[str, str]) -> Column:
    return lit(_SLOTS.index(slot)).alias("slot")


def _with_commas(values: Iterable[str]) -> Iterator[str]:
    return (f",{value}" if index else value for index, value in enumerate(values))


def _render_document(name: str, slots: Iterator[Iterator[str]]) -> Iterator[str]:
    """Yield a document's JSON in chunks, consuming its slots from the shared iterator."""
    if name == "stats":
        yield from next(slots)
    elif name in _LIST_PANELS:
        yield from ("[", *next(slots), "]")
    else:
        for index, key in enumerate(_CHARTS[name][1:]):
            yield ("]," if index else "{") + f'"{key}":['
            yield from next(slots)
        yield "]}"
