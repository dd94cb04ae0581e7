"""Data quality audits and maintenance jobs for the stored history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators import audits
from litscope.plans import maintenance
from litscope.queries.settings import MIGRATION_LOAD_DATE
from litscope.queries.sql_fragments import (
    AUTHOR_ROWS,
    IS_COMPLETE,
    KEYWORD_ROWS,
    LATEST_ARTICLES,
    RECEIVED_UTC,
    STORED_COUNTS,
)
from litscope.queries.workspace import create_store_from_history, create_empty_store
from litscope.scale.scratch import new_scratch_path
from litscope.sources.tables import read_history, read_old_store, read_table


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that a load wrote to only one or two of the three publication tables."""
    return audits.find_partially_loaded_articles(read_history(spark, data_dir))


STORE_CONSISTENCY_AUDIT_SQL = (
    f"SELECT * FROM {STORED_COUNTS} WHERE 0 IN (info_rows, author_rows, keyword_rows)"
)


def double_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factor by which duplicates inflate each country, month, author and keyword count."""
    return audits.audit_double_counting(read_history(spark, data_dir))


DOUBLE_COUNT_REPORT_SQL = """
    SELECT report, label, count(*) AS n_rows, count(DISTINCT article_id) AS n_articles,
           n_rows / n_articles AS inflation
    FROM (SELECT 'country' AS report, country AS label, article_id FROM pub_info
          UNION ALL SELECT 'month', pub_period, article_id FROM pub_info
          UNION ALL SELECT 'author', author, article_id FROM pub_authors
          UNION ALL SELECT 'keyword', keyword, article_id FROM pub_keywords)
    WHERE label IS NOT NULL GROUP BY report, label"""


def title_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each title is a reliable join key across the three legacy tables."""
    return audits.classify_title_matches(read_old_store(spark, data_dir))


TITLE_LINK_AUDIT_SQL = """
    WITH counts AS (
        SELECT title,
               (SELECT count(DISTINCT (abstract, country)) FROM old_pub_info o WHERE o.title = t.title) AS versions,
               (SELECT count(*) FROM old_pub_info o WHERE o.title = t.title) AS info_rows,
               (SELECT count(*) FROM old_authors o WHERE o.title = t.title) AS author_rows,
               (SELECT count(*) FROM old_keywords o WHERE o.title = t.title) AS keyword_rows
        FROM (SELECT title FROM old_pub_info UNION SELECT title FROM old_authors
              UNION SELECT title FROM old_keywords) t
    )
    SELECT title,
           CASE WHEN info_rows = 0 THEN 'orphan' WHEN versions > 1 THEN 'ambiguous'
                WHEN author_rows = 0 OR keyword_rows = 0 THEN 'partial' ELSE 'ok' END AS status,
           versions, info_rows, author_rows, keyword_rows
    FROM counts"""


def upsert_revised_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised catalogue articles into the history, and return the action taken for each ID."""
    store = create_store_from_history(spark, data_dir)
    actions = maintenance.upsert_revised_articles(
        store, read_table(spark, data_dir, "articles")
    )
    row_counts = (
        audits.count_rows_per_key(store.read())
        .groupBy("article_id")
        .agg(
            F.max(F.when(F.col("info_rows") > 0, F.col("run_date"))).alias("run_date"),
            *(F.sum(col_name).alias(col_name) for col_name in audits.ROW_COUNTS),
        )
        .where(F.col("info_rows") > 0)
    )
    summary = row_counts.join(actions, "article_id", "left").fillna("kept", ["action"])
    return summary.select("article_id", "action", "run_date", *audits.ROW_COUNTS)


UPSERT_REVISED_ARTICLES_SQL = f"""
    WITH stored AS (
        SELECT article_id, 'kept' AS action, max(run_date) FILTER (info_rows > 0) AS run_date,
               sum(info_rows)::BIGINT AS info_rows, sum(author_rows)::BIGINT AS author_rows,
               sum(keyword_rows)::BIGINT AS keyword_rows
        FROM {STORED_COUNTS} GROUP BY article_id HAVING sum(info_rows) > 0
    ), changed AS (
        SELECT article_id, if(stored.run_date IS NULL, 'inserted', 'updated'), {RECEIVED_UTC}::DATE AS arrival,
               1, {AUTHOR_ROWS}, {KEYWORD_ROWS}
        FROM {LATEST_ARTICLES} LEFT JOIN stored USING (article_id)
        WHERE {IS_COMPLETE} AND (stored.run_date IS NULL OR arrival > stored.run_date)
    )
    SELECT * FROM stored ANTI JOIN changed USING (article_id) UNION ALL SELECT * FROM changed"""


def withdraw_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the IDs in `id_requests` from the history, republish, and count the remaining rows per load and article."""
    store = create_store_from_history(spark, data_dir)
    maintenance.withdraw_articles(
        store,
        read_table(spark, data_dir, "id_requests"),
        new_scratch_path(spark, "site"),
    )
    return audits.count_rows_per_key(store.read())


WITHDRAW_ARTICLES_SQL = (
    f"SELECT * FROM {STORED_COUNTS} ANTI JOIN id_requests USING (article_id)"
)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by article into a new store, and return the number of rows removed per article."""
    return maintenance.compact_history(
        read_history(spark, data_dir), create_empty_store(spark)
    )


COMPACT_HISTORY_SQL = f"""
    WITH chosen AS (
        SELECT article_id, max(run_date) FILTER (least(info_rows, author_rows, keyword_rows) > 0) AS run_date,
               sum(info_rows + author_rows + keyword_rows) AS rows_before
        FROM {STORED_COUNTS} GROUP BY article_id
    )
    SELECT article_id, run_date, i.n AS info_rows, a.n AS author_rows, k.n AS keyword_rows,
           (rows_before - i.n - a.n - k.n)::BIGINT AS removed_rows
    FROM chosen
    NATURAL JOIN (SELECT article_id, run_date, count(*) AS n FROM (SELECT DISTINCT * FROM pub_info) GROUP BY ALL) i
    JOIN (SELECT article_id, run_date, count(*) AS n FROM (SELECT DISTINCT * FROM pub_authors) GROUP BY ALL) a
        USING (article_id, run_date)
    JOIN (SELECT article_id, run_date, count(*) AS n FROM (SELECT DISTINCT * FROM pub_keywords) GROUP BY ALL) k
        USING (article_id, run_date)"""


def migrate_old_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the title-keyed legacy database to a new store, and return the union of all three tables."""
    legacy_tables = read_old_store(spark, data_dir)
    articles = read_table(spark, data_dir, "articles")
    migrated_tables = maintenance.migrate_old_store(
        legacy_tables, articles, create_empty_store(spark), MIGRATION_LOAD_DATE
    )
    cols_by_table = {
        "pub_info": ("pub_period", "country"),
        "pub_authors": ("author", "affiliation"),
        "pub_keywords": ("keyword", F.lit(None).cast("string")),
    }
    dfs = (
        getattr(migrated_tables, name).select(F.lit(name), "article_id", "title", *cols)
        for name, cols in cols_by_table.items()
    )
    return reduce(DataFrame.union, dfs).toDF(
        "table_name", "article_id", "title", "value", "detail"
    )


MIGRATE_OLD_STORE_SQL = """
    WITH ids AS (
        SELECT title, min(article_id) AS article_id FROM articles
        GROUP BY title HAVING count(DISTINCT article_id) = 1
    ), old AS (
        SELECT 'pub_info' AS table_name, title,
               if(regexp_full_match(pub_date, '[0-9]{4}-([0-9]{1,2}|[0-9]{2}-01 00:00:00)')
                  AND try_cast(split_part(pub_date, '-', 2) AS INT) BETWEEN 1 AND 12,
                  pub_date[:5] || lpad(split_part(pub_date, '-', 2), 2, '0'), pub_date) AS value,
               country AS detail
        FROM old_pub_info
        UNION ALL
        SELECT 'pub_authors', title, author,
               nullif(if(length(a) > 1 AND a[1] IN ('''', '"') AND a[1] = a[-1], a[2:-2], a), '')
        FROM (SELECT *, affiliation_info AS a FROM old_authors)
        UNION ALL
        SELECT 'pub_keywords', title, keyword, NULL FROM old_keywords
    )
    SELECT table_name, article_id, title, value, detail FROM old LEFT JOIN ids USING (title)"""
