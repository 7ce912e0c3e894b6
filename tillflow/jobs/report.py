"""Batch sales analysis: print the sales tables and save a timestamped Markdown report."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.console import print_rows, iter_text_rows
from tillflow.functions.display import format_amount, format_count, format_report_time
from tillflow.functions.money import euros, rounded_mean_euros
from tillflow.operators import report
from tillflow.operators.totals import aggregate_by_label
from tillflow.sources.archive import scan_archive
from tillflow.sources.files import Location
from tillflow.workspace import materialize

# Report line templates. Labels are in French, as the report's readers expect.
TEMPLATE = (
    "# RAPPORT E-COMMERCE - {report_time}",
    "## Résumé",
    "- **Transactions** : {total_transactions}",
    "- **Utilisateurs** : {total_users}",
    "- **Villes** : {total_cities}",
    "- **Catégories** : {total_categories}",
    "## Statistiques Financières",
    "- Chiffre d'affaires : {revenue_total}€",
    "- Montant moyen : {montant_moy}€",
    "- Montant max : {montant_max}€",
    "- Montant min : {montant_min}€",
    "## Performance",
    "- Catégorie #1 : {top_category} ({top_category_revenue}€)",
    "- Ville #1 : {top_city} ({top_city_revenue}€)",
    "- Articles vendus : {quantite_total}",
)
# Console output: the totals, followed by the title and columns of each breakdown.
CONSOLE_TEMPLATE = (
    "{total_transactions} transactions analysées",
    "{total_users} utilisateurs uniques",
    "{total_cities} villes",
    "{total_categories} catégories",
    "Chiffre d'affaires total : {revenue_total}€",
    "Montant moyen            : {montant_moy}€",
    "Montant maximum          : {montant_max}€",
    "Montant minimum          : {montant_min}€",
    "Quantité moyenne         : {quantite_moy} articles",
    "Quantité totale          : {quantite_total} articles",
)
_BREAKDOWNS = {
    "category": (
        "catégorie",
        "revenue",
        "transactions",
        "montant_moy",
        "articles_vendus",
    ),
    "city": ("ville", "revenue", "transactions", "montant_moy"),
    "payment_method": ("méthode de paiement", "transactions", "revenue"),
}
_COUNT_FIELDS = ("total_transactions", "quantite_total")
_REVENUE_FIELDS = ("revenue_total", "top_category_revenue", "top_city_revenue")
_NO_SEPARATOR_FIELDS = ("montant_moy", "montant_max", "montant_min", "quantite_moy")


class SalesAnalysis:
    """An archive snapshot aggregated by label, with its one-row ``summary`` held on the driver."""

    def __init__(self, transactions: DataFrame):
        self.transactions = transactions
        self.by_label = materialize(aggregate_by_label(transactions))
        summary = report.compute_report_summary(self.by_label, by_user=transactions)
        self.summary = transactions.sparkSession.createDataFrame(summary.toArrow())

    def show(self) -> list[str]:
        """Print the totals, full breakdowns and top 10 tables, and return the totals as lines."""
        lines = render_report(self.summary, datetime.now(UTC), CONSOLE_TEMPLATE)
        print("\n".join(lines))
        groups = report.breakdowns(self.by_label).select(
            "dimension",
            "label",
            "transactions",
            format_amount(euros()).alias("revenue"),
            format_amount(rounded_mean_euros(), grouped=False).alias("montant_moy"),
            col("items").alias("articles_vendus"),
        )
        for dimension, rows in groupby(
            iter_text_rows(groups), lambda row: row.dimension
        ):
            title, *columns = _BREAKDOWNS[dimension]
            print(f"\nVentes par {title}")
            cells = ([row[name] for name in ("label", *columns)] for row in rows)
            print_rows([dimension, *columns], cells)
        for title, table, amount_column in (
            (
                "Top 10 utilisateurs",
                report.top_users(self.transactions),
                "total_depense",
            ),
            (
                "Top 10 transactions",
                report.top_transactions(self.transactions),
                "amount",
            ),
        ):
            print(f"\n{title}")
            print_rows(
                table.columns,
                iter_text_rows(
                    table.withColumn(amount_column, format_amount(amount_column))
                ),
            )
        return lines

    def save(self, path: str, report_time: datetime | None = None) -> list[str]:
        """Write the Markdown report, overwriting any previous one, and return its lines."""
        lines = render_report(self.summary, report_time or datetime.now(UTC))
        text = "".join(
            f"\n{line}\n" if line.startswith("## ") else f"{line}\n" for line in lines
        )
        Location(self.summary.sparkSession, path).write_text(text)
        return lines


def render_report(
    summary: DataFrame, report_time: datetime, template: Sequence[str] = TEMPLATE
) -> list[str]:
    """Render a template from a one-row report summary. Null metrics appear as ``None``."""
    [metrics] = summary.withColumns(
        {name: format_count(name) for name in _COUNT_FIELDS}
        | {name: format_amount(name, suffix="") for name in _REVENUE_FIELDS}
        | {
            name: format_amount(name, grouped=False, suffix="")
            for name in _NO_SEPARATOR_FIELDS
        }
        | {"report_time": format_report_time(lit(report_time))}
    ).collect()
    return [line.format_map(metrics.asDict()) for line in template]


def run_sales_report(
    spark: SparkSession,
    archive: str,
    report_path: str,
    report_time: datetime | None = None,
) -> SalesAnalysis:
    """Analyze the archive, print its tables and save the report. Fail if the archive is missing."""
    analysis = SalesAnalysis(scan_archive(spark, archive))
    analysis.show()
    analysis.save(report_path, report_time)
    return analysis
