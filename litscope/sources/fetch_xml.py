"""Parsing of article records from the literature service's XML fetch responses.

The text is split at every opening record tag and each record is parsed independently. Spark's XML file
reader stops at the first malformed record and cannot split a file; this approach isolates bad records
and lets multiple tasks read a file of any size.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.dates import parse_issue_date
from litscope.scale.sizing import spread

RECORD_TAG = "IndexedArticle"
BOOK_TAG = "IndexedBookArticle"

# Schemas for the elements read from a record's MedlineCitation. Field names match the source XML.
_ID_ELEMENT = "PMID: string"
_ALL_ELEMENTS = f"""
    {_ID_ELEMENT},
    Article: struct<
        Journal: struct<
            Title: string,
            JournalIssue: struct<
                PubDate: struct<Year: string, Month: string, Day: string, MedlineDate: string>>>,
        ArticleTitle: string,
        Abstract: struct<AbstractText: array<string>>,
        AuthorList: struct<Author: array<struct<
            LastName: string, ForeName: string, CollectiveName: string, Identifier: string,
            AffiliationInfo: array<struct<Affiliation: string>>>>>>,
    MedlineJournalInfo: struct<Country: string>,
    KeywordList: array<struct<Keyword: array<string>>>
"""

# Inline markup such as <i> or <mml:mi>. Structural elements all start with an uppercase letter.
_INLINE_NAME = r"[a-z][\w:.-]*+"
_REFERENCE = r"&(?:amp|lt|gt|quot|apos|#\w++);"
_ATTRIBUTE = rf"""\s++[\w:.-]++\s*+=\s*+(?:"(?:[^<&"]++|{_REFERENCE})*+"|'(?:[^<&']++|{_REFERENCE})*+')"""
_CDATA = r"(?s:<!\[CDATA\[.*?\]\]>)"
# The two code points that are invalid in XML but accepted by Spark's parser.
_NON_CHARACTERS = "\ufffe\uffff"


def parse_xml(text: Column | str, schema: str) -> Column:
    """Parse XML into one column per schema field, plus ``_corrupt_record`` for malformed text.

    Whitespace is preserved. The result is wrapped in a generator because the optimizer would inline a plain
    expression into every downstream filter and reparse the text for each one.
    """
    options = {
        "ignoreSurroundingSpaces": "false",
        "excludeAttribute": "true",
        "mode": "PERMISSIVE",
    }
    return F.inline(
        F.array(F.from_xml(text, f"{schema}, _corrupt_record string", options))
    )


def opening_tag_pattern(tag: str) -> str:
    """Return a regex matching the element's opening tag, with or without attributes."""
    return rf"<{re.escape(tag)}(?:\s[^<>]*)?>"


def response_name(response_id: Column) -> Column:
    """Format a response ID as the ``source`` value of a record or page."""
    return F.concat(F.lit("response "), response_id.cast("string"))


def with_source(responses: DataFrame) -> DataFrame:
    """Add a ``source`` column derived from ``response_id``."""
    return responses.withColumn("source", response_name(F.col("response_id")))


def split_bodies(bodies: DataFrame, record_tag: str) -> DataFrame:
    """Explode ``body`` into one row per record, with its ``text`` and whether it has a closing tag (``closed``)."""
    text = F.col("text")
    closing_tag = f"</{record_tag}>"
    is_closed = text.contains(closing_tag)
    complete_record = F.concat(
        F.substring_index(text, closing_tag, 1), F.lit(closing_tag)
    )
    return (
        bodies.withColumn(
            "text", F.explode(F.split("body", f"(?={opening_tag_pattern(record_tag)})"))
        )
        .drop("body")
        .where(text.rlike(rf"\A{opening_tag_pattern(record_tag)}"))
        .withColumns(
            {
                "closed": is_closed,
                "text": F.when(is_closed, complete_record).otherwise(text),
            }
        )
    )


def split_responses(responses: DataFrame, record_tag: str = RECORD_TAG) -> DataFrame:
    """Split responses into one row per record, with its ``text`` and ``source``."""
    bodies = spread(responses).select("response_id", "run_date", "received_at", "body")
    return split_bodies(with_source(bodies), record_tag)


def _normalize_inline_markup(text: Column) -> Column:
    """Strip attributes from inline tags and escape self-closing ones, which the parser would expand to a tag pair."""
    stripped = F.regexp_replace(
        text, rf"({_CDATA})|(<{_INLINE_NAME})(?:{_ATTRIBUTE})*+\s*+(?=/?>)", "$1$2"
    )
    up_to_empty_tag = rf"\G((?:[^<]++|{_CDATA}|<(?!{_INLINE_NAME}/>))*+)<"
    needs_normalization = text.rlike(rf"<{_INLINE_NAME}[\s/]")
    return F.when(
        needs_normalization, F.regexp_replace(stripped, up_to_empty_tag, "$1&lt;")
    ).otherwise(text)


def _parse(records: DataFrame, citation_schema: str) -> DataFrame:
    article_id = F.col("MedlineCitation.PMID")
    text = F.col("text")
    is_corrupt = reduce(
        or_, map(text.contains, _NON_CHARACTERS), F.col("_corrupt_record").isNotNull()
    )
    error_code = (
        F.when(is_corrupt & ~F.col("closed"), "cut_off")
        .when(is_corrupt, "ill_formed")
        .when(article_id.isNull(), "no_id")
    )
    return (
        records.select(
            "*",
            parse_xml(
                _normalize_inline_markup(text),
                f"MedlineCitation struct<{citation_schema}>",
            ),
        )
        .withColumns(
            {"problem": error_code, "text": F.when(error_code.isNotNull(), text)}
        )
        .withColumn("article_id", article_id)
        .drop("closed", "_corrupt_record")
    )


def parse_ids(records: DataFrame) -> DataFrame:
    """Parse records like :func:`parse_records`, but extract only ``article_id``."""
    return _parse(records, _ID_ELEMENT).drop("MedlineCitation")


def _coalesce_to_empty_array(entries: Column) -> Column:
    return F.coalesce(entries, F.array())


def _children(parent: Column, tag: str) -> Column:
    """Return the child elements named ``tag``: null if the parent is missing, an empty array if it has none."""
    return F.when(parent.isNotNull(), _coalesce_to_empty_array(parent[tag]))


def _parse_author(element: Column) -> Column:
    return F.struct(
        element["LastName"].alias("last_name"),
        element["ForeName"].alias("fore_name"),
        element["CollectiveName"].alias("collective_name"),
        element["Identifier"].alias("identifier"),
        _coalesce_to_empty_array(
            F.array_compact(element["AffiliationInfo"]["Affiliation"])
        ).alias("affiliations"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse split records and add the catalogue columns.

    ``problem`` is null for a valid record, otherwise ``cut_off``, ``ill_formed`` or ``no_id``. Only invalid
    records keep their raw ``text``.
    """
    citation = F.col("MedlineCitation")
    article = citation["Article"]
    issue_date = article["Journal"]["JournalIssue"]["PubDate"].cast(
        "struct<year: string, month: string, day: string, free_text: string>"
    )
    fields = {
        "search_date": parse_issue_date(issue_date),
        "title": article["ArticleTitle"],
        "abstract_sections": _children(article["Abstract"], "AbstractText"),
        "journal": article["Journal"]["Title"],
        "country": citation["MedlineJournalInfo"]["Country"],
        "issue_date": issue_date,
        "authors": F.transform(
            _children(article["AuthorList"], "Author"), _parse_author
        ),
        "keyword_lists": F.transform(
            _coalesce_to_empty_array(citation["KeywordList"]["Keyword"]),
            _coalesce_to_empty_array,
        ),
    }
    return _parse(records, _ALL_ELEMENTS).withColumns(fields).drop("MedlineCitation")


def good_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that parsed without errors, including those with missing fields."""
    return parsed_df.where(F.col("problem").isNull()).drop("problem", "text")


def bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records in the quarantine schema."""
    return parsed_df.where(F.col("problem").isNotNull()).select(
        "source", "problem", "text", "run_date"
    )
