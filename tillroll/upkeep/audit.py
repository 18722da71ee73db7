"""Data quality checks for the document fields that reports depend on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, exists, explode, isnull, lit

from tillroll.functions.dates import parse_business_date
from tillroll.functions.tickets import is_fuel
from tillroll.operators.lines import (
    line_struct_array,
    line_field_array,
    select_ticket_fields,
)
from tillroll.runtime import new_scratch_path
from tillroll.sources.tables import read_transactions


def build_quality_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Null and empty arrays do not violate any rule."""
    return {
        "no_type": isnull("tranType"),
        "bad_date": isnull(parse_business_date(col("Date"))),
        "no_ticket_number": isnull("TxnNum"),
        "no_total": isnull("Total"),
        "bad_duration": isnull("WaitTime") | (col("WaitTime") < 0),
        "no_quantity": exists(line_field_array("Qty"), isnull),
        "no_department": exists(line_field_array("DeptNum"), isnull),
        "fuel_incomplete": exists(
            line_struct_array("line_type", "FuelProductDesc", "Volume"),
            lambda line: is_fuel(line["line_type"])
            & (line["FuelProductDesc"].isNull() | line["Volume"].isNull()),
        ),
        "no_pay_code": exists(line_field_array("MopName"), isnull),
    }


def broken_rules(documents: DataFrame) -> DataFrame:
    """Return one row per document and violated `rule`."""
    rules = build_quality_rules()
    results = (
        select_ticket_fields(documents)
        .withColumns(rules)
        .unpivot(["doc_id", "site_id"], list(rules), "rule", "is_broken")
    )
    return results.filter("is_broken").drop("is_broken")


def audit_documents(documents: DataFrame, violations_path: str) -> DataFrame:
    """Write one row per document and violated rule, and return failure counts per site and rule."""
    violations = broken_rules(documents)
    violations.write.parquet(violations_path)

    stored_violations = documents.sparkSession.read.schema(violations.schema).parquet(
        violations_path
    )
    failure_counts = stored_violations.groupBy("site_id", "rule").agg(
        count("*").alias("n_failed")
    )
    return (
        documents.groupBy("site_id")
        .agg(count("*").alias("n_docs"))
        .select(
            "site_id", explode(lit(list(build_quality_rules()))).alias("rule"), "n_docs"
        )
        .join(failure_counts, ["site_id", "rule"], "left")
        .fillna({"n_failed": 0})
    )


def document_quality_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the stored documents against the quality rules, write the violations and count failures per site."""
    return audit_documents(
        read_transactions(spark, data_dir),
        target or new_scratch_path(spark, "findings"),
    )
