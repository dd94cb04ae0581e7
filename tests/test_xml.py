"""Tests for parsing the service's XML. All records are synthetic, and some are intentionally malformed."""

import gzip
from datetime import date

import pytest

from litscope.plans import intake
from litscope.sources.fetch_xml import (
    bad_records,
    good_records,
    parse_records,
    split_responses,
)
from litscope.sources.landing import land_responses, read_landing
from litscope.sources.run_tables import quarantine_table
from litscope.sources.tables import read_table, stream_table
from litscope.streaming.ingest import keep_latest_revision
from tests.support.rows import (
    SUNDAY,
    make_article,
    collect_dicts,
    fetch_body,
    make_df,
    record_xml,
    response,
    search_body,
    collect_tuples,
)

TRUNCATED_RECORD = record_xml("2").removesuffix("</IndexedArticle>")
MALFORMED_RECORD = record_xml("4", rest="<Note>4 & 5</Note>")
MISSING_ID_RECORD = record_xml("6", rest="<Cites><PMID>9</PMID></Cites>").replace(
    "PMID", "Other", 2
)
MIXED_RESPONSE_BODY = fetch_body(
    record_xml("1"),
    TRUNCATED_RECORD,
    record_xml("3"),
    MALFORMED_RECORD,
    record_xml("5"),
    MISSING_ID_RECORD,
)


def write_landing_file(tmp_path, name: str, data: bytes) -> str:
    folder = tmp_path / "landing" / f"run_date={SUNDAY}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(data)
    return str(folder.parent)


def test_bad_records_are_quarantined_with_raw_text_without_affecting_valid_records(
    spark, output
):
    status_df = intake.validate_fetch_responses(
        make_df("fetch_responses", [response(8, MIXED_RESPONSE_BODY)]), output
    )
    assert collect_tuples(status_df, "status", "good_records", "bad_records") == [
        ("damaged", 3, 3)
    ]
    assert collect_tuples(quarantine_table(spark, output, "records").read()) == [
        ("response 8", "cut_off", TRUNCATED_RECORD + "\n", SUNDAY),
        ("response 8", "ill_formed", MALFORMED_RECORD, SUNDAY),
        ("response 8", "no_id", MISSING_ID_RECORD, SUNDAY),
    ]


def test_text_is_decoded_but_not_trimmed_and_keeps_inline_tags():
    record = record_xml(
        "007",
        title="<ArticleTitle> Q<sub>2</sub> &amp; &#233; <![CDATA[<3]]> </ArticleTitle>",
    )
    parsed_df = parse_records(
        split_responses(make_df("fetch_responses", [response(1, fetch_body(record))]))
    )
    assert collect_tuples(parsed_df, "article_id", "title") == [
        ("007", " Q<sub>2</sub> & é <3 ")
    ]


def test_inline_tag_attributes_are_stripped_and_self_closing_tags_are_preserved():
    titles = {
        """a<br/>b<br class="x" />c""": "a<br/>b<br/>c",
        """<i class="x" id='1 &amp; 2'>a</i><mml:mi v=">">b</mml:mi>""": "<i>a</i><mml:mi>b</mml:mi>",
        """&lt;i class="x"&gt;<![CDATA[<b id="1"><br/>]]><hr/>""": """<i class="x"><b id="1"><br/><hr/>""",
        """<i class="1 & 2">a</i>""": None,
    }
    records = [
        record_xml("1", title=f"<ArticleTitle>{title}</ArticleTitle>")
        for title in titles
    ]
    responses_df = make_df(
        "fetch_responses",
        [response(i, fetch_body(record)) for i, record in enumerate(records)],
    )
    parsed_titles = dict(
        collect_tuples(
            good_records(parse_records(split_responses(responses_df))),
            "response_id",
            "title",
        )
    )
    assert [parsed_titles.get(i) for i in range(len(titles))] == list(titles.values())


@pytest.mark.parametrize("character", ["\ufffe", "\uffff", "&#xFFFE;", "\x01"])
def test_invalid_xml_character_marks_record_ill_formed(character):
    body = fetch_body(
        record_xml("1", title=f"<ArticleTitle>{character}</ArticleTitle>")
    )
    parsed_df = parse_records(
        split_responses(make_df("fetch_responses", [response(1, body)]))
    )
    assert collect_tuples(parsed_df, "problem") == [("ill_formed",)]


def test_landing_files_and_source_table_yield_same_valid_and_quarantined_records(
    spark, medium_dir, tmp_path
):
    record = record_xml("8", rest="<IndexedArticleRef>9</IndexedArticleRef>")
    truncated_responses = [
        response(-1 - end, fetch_body(record)[:end])
        for end in range(len(fetch_body(record)) + 1)
    ]
    responses_df = read_table(spark, medium_dir, "fetch_responses").union(
        make_df("fetch_responses", truncated_responses)
    )
    land_responses(responses_df, str(tmp_path / "landing"))
    file_df = parse_records(read_landing(spark, str(tmp_path / "landing")))
    assert collect_tuples(file_df) == collect_tuples(
        parse_records(split_responses(responses_df)), *file_df.columns
    )


@pytest.mark.parametrize("split_bytes", ["700", "1m"])
def test_file_reader_keeps_record_with_similar_inner_tag_and_does_not_close_truncated_records(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    body = (
        MIXED_RESPONSE_BODY
        + record_xml("7", rest="<IndexedArticleRef>9</IndexedArticleRef>")
        + TRUNCATED_RECORD
    )
    file_df = parse_records(
        read_landing(spark, write_landing_file(tmp_path, "a.xml", body.encode()))
    ).drop("source")
    table_df = parse_records(
        split_responses(make_df("fetch_responses", [response(1, body)]))
    )
    assert collect_tuples(file_df) == collect_tuples(table_df, *file_df.columns)
    assert collect_tuples(good_records(file_df), "article_id") == [
        ("1",),
        ("3",),
        ("5",),
        ("7",),
    ]


def test_record_tag_is_configurable_and_may_have_attributes(spark, tmp_path):
    body = MIXED_RESPONSE_BODY.replace("IndexedArticle", "Paper").replace(
        "<Paper>", '<Paper Status="new">'
    )
    table_df = split_responses(make_df("fetch_responses", [response(1, body)]), "Paper")
    file_df = read_landing(
        spark, write_landing_file(tmp_path, "a.xml", body.encode()), record_tag="Paper"
    )
    for records_df in (table_df, file_df):
        assert collect_tuples(
            good_records(parse_records(records_df)), "article_id"
        ) == [("1",), ("3",), ("5",)]


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "10000")
    body = fetch_body(
        *(record_xml(str(i), country="<Country>疫苗</Country>") for i in range(500))
    )
    records_df = good_records(
        parse_records(
            read_landing(spark, write_landing_file(tmp_path, "a.xml", body.encode()))
        )
    )
    assert records_df.rdd.getNumPartitions() > 10
    assert collect_tuples(records_df, "article_id", "country") == sorted(
        (str(i), "疫苗") for i in range(500)
    )


def test_compressed_files_are_read_and_recorded_as_source(spark, tmp_path):
    parsed_df = parse_records(
        read_landing(
            spark,
            write_landing_file(
                tmp_path, "a.xml.gz", gzip.compress(MIXED_RESPONSE_BODY.encode())
            ),
        )
    )
    assert good_records(parsed_df).count() == 3
    assert [
        row["source"].endswith("/a.xml.gz")
        for row in collect_dicts(bad_records(parsed_df))
    ] == [True] * 3


def test_invalid_search_pages_yield_no_ids_and_are_quarantined(spark, output):
    bodies = ["﻿" + search_body("1", "", "1"), search_body("2", "3")[:-30], None]
    bodies.append("<eSearchResult><ERROR>Busy</ERROR></eSearchResult>")
    pages_df = make_df(
        "search_responses", [response(i, body) for i, body in enumerate(bodies)]
    )
    assert collect_tuples(
        intake.parse_search_responses(pages_df, output), "article_id", "times_listed"
    ) == [("1", 2)]
    assert collect_tuples(
        quarantine_table(spark, output, "pages").read(), "problem", "text"
    ) == [
        ("empty", None),
        ("error", bodies[3]),
        ("ill_formed", bodies[1]),
    ]


def test_xml_to_articles_overwrites_catalogue_per_run_date(spark, output, tmp_path):
    later_response = response(2, fetch_body(record_xml("7")), date(2021, 3, 21))
    intake.xml_to_articles(
        make_df("fetch_responses", [response(1, MIXED_RESPONSE_BODY), later_response]),
        output,
    )
    intake.xml_to_articles(
        make_df("fetch_responses", [response(3, fetch_body(record_xml("2")))]), output
    )
    assert collect_tuples(read_table(spark, output, "articles"), "article_id") == [
        ("2",),
        ("7",),
    ]
    assert quarantine_table(spark, output, "records").read().isEmpty()
    latest_df = keep_latest_revision(
        stream_table(spark, output, "articles"), str(tmp_path / "current")
    )
    assert collect_tuples(latest_df, "article_id") == [("2",), ("7",)]


def test_complete_and_rejected_records_are_written_to_separate_partitions(
    spark, output
):
    intake.validate_articles(
        make_df("articles", [make_article("1"), make_article("2", country=None)]),
        output,
    )
    partition_dfs = (
        spark.read.parquet(f"{output}/checked/status={status}")
        for status in ("complete", "rejected")
    )
    assert [
        collect_tuples(df, "article_id", "journal", "missing") for df in partition_dfs
    ] == [
        [("1", "Annals", "")],
        [("2", "Annals", "country")],
    ]
