"""Parse JSON responses from the ratings feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import with_pushdown_barrier
from tickerloom.functions.dates import parse_date_strict
from tickerloom.functions.documents import parse_json_records
from tickerloom.functions.text import attachment_name
from tickerloom.operators.joins import lookup
from tickerloom.operators.skipping import Selection
from tickerloom.sources.landed import filter_by_kind

RATING_RESPONSE = "rating_response"
RESPONSE_TEXT_COLUMNS = ("body_text", "content_disposition")

# Maps each rating column to its field name in the feed.
RATING_FIELDS = {
    "rating_date": "IVA_RATING_DATE",
    "current_rating": "IVA_COMPANY_RATING",
    "previous_rating": "IVA_PREVIOUS_RATING",
    "rating_trend": "IVA_RATING_TREND",
    "rating_analysis": "IVA_RATING_ANALYSIS",
}


def _extract_ratings(responses: DataFrame) -> DataFrame:
    """Replace each response's text columns with its parsed rating and an `outcome`.

    The outcome is `ok` for exactly one issuer. Otherwise it is `unreadable`, `no_issuer` or
    `many_issuers`, the rating is null, and the raw body is kept in `rejected_body`. `report_ok`
    indicates whether the report was also downloaded.
    """
    issuer_schema = ", ".join(f"{field} string" for field in RATING_FIELDS.values())
    issuers = parse_json_records("body_text", "result.issuers", issuer_schema)
    issuer_count = F.array_size("issuers")
    outcome = (
        F.when(issuer_count == 0, "no_issuer")
        .when(issuer_count == 1, "ok")
        .when(issuer_count > 1, "many_issuers")
        .otherwise("unreadable")
    )
    issuer = F.when(issuer_count == 1, F.get("issuers", 0))
    rating_cols = {name: issuer[field] for name, field in RATING_FIELDS.items()}
    rating_cols["rating_date"] = parse_date_strict(
        rating_cols["rating_date"], "yyyy-MM-dd"
    )
    report_name = attachment_name("content_disposition")
    return responses.withColumn("issuers", with_pushdown_barrier(issuers)).select(
        *[
            name
            for name in responses.columns
            if name not in (*RESPONSE_TEXT_COLUMNS, "has_report")
        ],
        outcome.alias("outcome"),
        *[value.alias(name) for name, value in rating_cols.items()],
        report_name.alias("report_name"),
        (report_name.isNotNull() & F.col("has_report")).alias("report_ok"),
        F.when(outcome != "ok", F.col("body_text")).alias("rejected_body"),
    )


def parse_rating_responses(landed: DataFrame) -> DataFrame:
    """Return one row per landed response, including resent ones, with its rating and `outcome`."""
    responses = filter_by_kind(landed, RATING_RESPONSE).withColumn(
        "has_report", F.isnotnull("attachment")
    )
    metadata_cols = ("file_id", "file_name", "received_at", "has_report")
    return _extract_ratings(responses.select(*metadata_cols, *RESPONSE_TEXT_COLUMNS))


def parse_selected_responses(selection: Selection, responses: DataFrame) -> DataFrame:
    """Add parsed ratings to the selection's rows, keeping report attachments out of the joins.

    Filtering for missing reports lets Parquet use its null counts to skip reading the others.
    """
    missing_reports = responses.filter("attachment is null").selectExpr(
        "file_id", "false as has_report"
    )
    text_df = selection.fetch(responses.select("file_id", *RESPONSE_TEXT_COLUMNS))
    flagged_df = lookup(text_df, selection.narrow(missing_reports), "file_id").fillna(
        {"has_report": True}
    )
    return _extract_ratings(flagged_df)
