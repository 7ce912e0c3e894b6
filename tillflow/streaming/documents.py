"""Incrementally update the dashboard's six JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, zeroifnull
from pyspark.sql.types import StructType

from tillflow.functions.columns import all_not_null
from tillflow.jobs.dashboard import read_dashboard, write_documents
from tillflow.operators import dashboard
from tillflow.operators.totals import aggregate_by_label
from tillflow.schemas import TRANSACTION_FIELDS
from tillflow.sources.archive import read_archive_stream, scan_existing_archive
from tillflow.sources.files import Location
from tillflow.sources.stored import KeyedTable
from tillflow.streaming.runtime import LARGE_STATE_SETTINGS, Output, store_batches
from tillflow.streaming.windows import deduplicate_stream
from tillflow.workspace import cached


def follow_dashboard(
    spark: SparkSession,
    archive: str,
    output: str,
    checkpoint: str,
    trigger: str = "10 seconds",
) -> Output:
    """Stream an archive's committed files into the dashboard documents.

    Raises :class:`NoDataYet` if the archive has no committed files.
    """
    scan_existing_archive(spark, archive)
    return start_documents(
        read_archive_stream(spark, archive), output, checkpoint, trigger
    )


def start_documents(
    transactions: DataFrame, output: str, checkpoint: str, trigger: str = "10 seconds"
) -> Output:
    """Overwrite the documents after each micro-batch to reflect all rows processed so far.

    Seen user IDs are kept in the state store, so an exact distinct count costs one lookup per user
    in a batch. All other state is no larger than the documents and is stored under ``checkpoint``.
    """
    spark = transactions.sparkSession
    state_path = f"{checkpoint}/panels"
    sales = transactions.select(*TRANSACTION_FIELDS)
    new_users = deduplicate_stream(
        sales.filter(all_not_null("user_id")), ["user_id"]
    ).toDF("newcomer")
    label_totals_table = KeyedTable(
        spark, f"{state_path}/labels", schema=aggregate_by_label(sales).schema
    )
    user_count_table = KeyedTable(
        spark, f"{state_path}/users", schema=StructType.fromDDL("users bigint")
    )
    top_table = KeyedTable(
        spark, f"{state_path}/largest", schema=dashboard.largest_rows(sales).schema
    )
    recent_table = KeyedTable(
        spark, f"{state_path}/newest", schema=dashboard.newest_rows(sales).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            user_increments = batch_df.filter(all_not_null("newcomer")).select(
                lit(1).alias("users")
            )
            user_counts = user_increments.union(user_count_table.read(before=batch_id))
            user_count_table.replace(
                user_counts.agg(zeroifnull(F.sum("users")).alias("users")), batch_id
            )
            batch_sales = batch_df.filter(isnull("newcomer")).drop("newcomer")
            label_totals_table.replace(
                aggregate_by_label(
                    batch_sales, earlier=label_totals_table.read(before=batch_id)
                ),
                batch_id,
            )
            for table, top_k_fn in (
                (top_table, dashboard.largest_rows),
                (recent_table, dashboard.newest_rows),
            ):
                previous_df = table.read(before=batch_id).drop("rank")
                table.replace(top_k_fn(batch_sales.unionByName(previous_df)), batch_id)
        top_panel = dashboard.build_top_transactions_panel(top_table.read())
        feed = dashboard.format_feed(recent_table.read())
        write_documents(
            output, label_totals_table.read(), user_count_table.read(), top_panel, feed
        )

    Location(spark, output).make_folder()
    sales_and_new_users = sales.unionByName(new_users, allowMissingColumns=True)
    query_checkpoint = f"{checkpoint}/query"
    query = store_batches(
        sales_and_new_users,
        process_batch,
        state_path,
        query_checkpoint,
        trigger,
        "update",
        LARGE_STATE_SETTINGS,
    )
    return Output(query, lambda: read_dashboard(spark, output))
