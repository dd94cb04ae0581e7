"""Parse article ids from the literature service's XML search responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.sources.fetch_xml import parse_xml

_PAGE_FIELDS = "IdList array<struct<Id: array<string>>>, ERROR string"

# The parser accepts any root element and ignores trailing content, so both are validated here.
_XML_MISC = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"
_DOCTYPE = r"(?:<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>)?"
_EXPECTED_ROOT = rf"(?s)\A{_XML_MISC}{_DOCTYPE}{_XML_MISC}<eSearchResult[\s/>]"
_TRAILING_CONTENT = rf"(?s)</eSearchResult\s*>{_XML_MISC}."


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each response, replacing its ``body`` with the ``ids`` it lists.

    ``problem`` is null for a valid page, otherwise ``empty``, ``error`` or ``ill_formed``. An invalid page
    yields no ids, even those preceding a truncation, and retains any raw content in ``text``.
    """
    body = F.col("body")
    ids = F.array_remove(F.flatten(F.array_compact(F.col("IdList.Id"))), "")
    problem = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(F.col("_corrupt_record").isNotNull(), "ill_formed")
        .when(F.col("ERROR").isNotNull() & F.get(ids, 0).isNull(), "error")
        .when(~body.rlike(_EXPECTED_ROOT) | body.rlike(_TRAILING_CONTENT), "ill_formed")
    )
    return (
        responses.withColumn("body", F.ltrim(body, F.lit("\N{BYTE ORDER MARK}")))
        .select("*", parse_xml(body, _PAGE_FIELDS))
        .withColumn("problem", problem)
        .select(
            *responses.drop("body").columns,
            "problem",
            F.when(F.col("problem") != "empty", body).alias("text"),
            F.when(F.col("problem").isNull(), ids).alias("ids"),
        )
    )


def listings(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per listed id, keeping duplicates."""
    return pages.select("run_date", "received_at", F.explode("ids").alias("article_id"))
