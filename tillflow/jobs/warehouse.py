"""Export the archive as a star schema with standardized labels, for a warehouse or BI tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pandas_udf, xxhash64

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.functions.columns import all_not_null
from tillflow.functions.in_task import fold_labels
from tillflow.functions.money import euros
from tillflow.functions.times import utc_month
from tillflow.operators.quality import get_known_labels
from tillflow.operators.totals import aggregate_sales
from tillflow.schemas import LABEL_FIELDS
from tillflow.sources.files import staged
from tillflow.workspace import materialize

UNKNOWN = "Unknown"
_KEYS = tuple(f"{field}_key" for field in LABEL_FIELDS)
_MEASURES = ("transactions", "cents")


def export_warehouse(
    transactions: DataFrame, known_labels: DataFrame, target: str
) -> DataFrame:
    """Write ``fact_sales`` and three ``dim_`` tables, and return control totals of the output.

    Facts are partitioned by month without a shuffle, since the archive is roughly in time order.
    The new export replaces the previous one only after its foreign keys are validated.
    """
    spark = transactions.sparkSession
    facts = _build_fact_table(
        transactions, _build_label_mapping(transactions, known_labels)
    )
    with staged(spark, target) as staging_path:
        dimensions = {
            field: _written(
                _dimension(known_labels, field), f"{staging_path}/dim_{field}"
            )
            for field in LABEL_FIELDS
        }
        facts = _written(facts, f"{staging_path}/fact_sales", "month")
        totals = _validate_control_totals(facts, dimensions, transactions.count())
    return totals.select(
        "month", *LABEL_FIELDS, "transactions", euros().alias("revenue")
    )


def _surrogate_key(label: Column) -> Column:
    """Hash a label into a surrogate key that is stable across exports."""
    return xxhash64(coalesce(label, lit(UNKNOWN)))


def _dimension(known_labels: DataFrame, field: str) -> DataFrame:
    unknown_member = known_labels.sparkSession.range(1, numPartitions=1).select(
        lit(field).alias("field_name"), lit(UNKNOWN).alias("known_label")
    )
    members = get_known_labels(known_labels.unionByName(unknown_member), field)
    return members.select(_surrogate_key(col(field)).alias(f"{field}_key"), field)


def _build_label_mapping(transactions: DataFrame, known_labels: DataFrame) -> DataFrame:
    """Map each observed spelling to its known label, omitting unmatched spellings.

    Spellings are deduplicated first so that the Python UDF processes each only once.
    """
    normalize_udf = pandas_udf(fold_labels, "string")
    observed_labels = transactions.select(*LABEL_FIELDS).distinct()
    spellings = observed_labels.unpivot(
        [], list(LABEL_FIELDS), "field_name", "spelling"
    ).distinct()
    matches = spellings.withColumn("folded", normalize_udf("spelling")).join(
        known_labels.withColumn("folded", normalize_udf("known_label")),
        ["field_name", "folded"],
    )
    return materialize(
        matches.groupBy("field_name", "spelling").agg(
            F.min("known_label").alias("label")
        )
    )


def _build_fact_table(transactions: DataFrame, spellings: DataFrame) -> DataFrame:
    facts = transactions.withColumn("month", utc_month())
    for field in LABEL_FIELDS:
        labels = spellings.where(col("field_name") == field).select("spelling", "label")
        facts = skew_aware_lookup_join(
            facts, labels.toDF(field, "label"), [field], "left", costly=True
        )
        facts = facts.withColumn(f"{field}_key", _surrogate_key(col("label"))).drop(
            field, "label"
        )
    return facts


def _written(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _validate_control_totals(
    facts: DataFrame, dimensions: dict[str, DataFrame], expected_count: int
) -> DataFrame:
    """Validate referential integrity and the row count, and return totals by label.

    A missing dimension key leaves a fact unmatched, and a duplicate key counts it twice.
    """
    totals = aggregate_sales(facts, ["month", *_KEYS], _MEASURES)
    for field, dimension in dimensions.items():
        totals = totals.join(dimension, f"{field}_key", "left")
    totals = materialize(totals)
    counts = dict(
        totals.groupBy(all_not_null(*LABEL_FIELDS)).sum("transactions").collect()
    )
    matched_count = counts.get(True, 0)
    unmatched_count = counts.get(False, 0)
    if unmatched_count or matched_count != expected_count:
        raise RuntimeError(
            f"Of {expected_count} facts, {unmatched_count} find no dimension member and {matched_count} resolve"
        )
    return totals
