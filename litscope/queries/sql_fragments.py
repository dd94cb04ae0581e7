"""DuckDB SQL fragments shared across queries."""

LATEST_ARTICLES = "(SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at DESC) = 1)"
EARLIEST_ARTICLES = "(SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at) = 1)"
IS_COMPLETE = """(title IS NOT NULL AND issue_date IS NOT NULL AND authors IS NOT NULL
    AND abstract_sections[1] IS NOT NULL AND country IS NOT NULL)"""
RECEIVED_UTC = "make_timestamp(epoch_us(received_at))"

MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"
_MONTH = f"coalesce(lpad(list_position({MONTHS}, issue_date.month)::VARCHAR, 2, '0'), issue_date.month, 'None')"
_IS_VALID_PERIOD = f"""(regexp_full_match(issue_date.year, '[0-9]{{4}}') AND issue_date.year <> '0000'
    AND regexp_full_match({_MONTH}, '[0-9]{{1,2}}') AND try_cast({_MONTH} AS INT) BETWEEN 1 AND 12)"""
PUB_PERIOD = f"coalesce(issue_date.year, 'None') || '-' || if({_IS_VALID_PERIOD}, lpad({_MONTH}, 2, '0'), {_MONTH})"
PUB_MONTH = f"make_date(try_cast(if({_IS_VALID_PERIOD}, issue_date.year, NULL) AS INT), try_cast({_MONTH} AS INT), 1)"

# Number of rows a complete record produces in the author and keyword tables.
AUTHOR_ROWS = "greatest(len(authors), 1)::BIGINT"
KEYWORD_ROWS = "coalesce(list_sum([greatest(coalesce(len(l), 0), 1) FOR l IN keyword_lists]), 1)::BIGINT"

# Row counts in the history tables per load and article.
STORED_COUNTS = """(
    SELECT run_date, article_id, sum(i)::BIGINT AS info_rows, sum(a)::BIGINT AS author_rows,
           sum(k)::BIGINT AS keyword_rows
    FROM (SELECT run_date, article_id, 1 AS i, 0 AS a, 0 AS k FROM pub_info
          UNION ALL SELECT run_date, article_id, 0, 1, 0 FROM pub_authors
          UNION ALL SELECT run_date, article_id, 0, 0, 1 FROM pub_keywords)
    GROUP BY ALL)"""

PANEL_SIZE = "CASE panel WHEN 'month' THEN 13 WHEN 'country' THEN 11 ELSE 3 END"


def tokenize_sql(text_expr: str) -> str:
    """Return SQL that splits a text expression into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}]+')"


TOKENS = tokenize_sql("concat_ws(' ', title, array_to_string(abstract_sections, ' '))")
MATCHES_TERM = f"list_has_all({TOKENS}, ['covid', '19', 'vaccine'])"


def saved_search_hits_sql(articles: str) -> str:
    """Return a subquery that joins each saved search to its matching article records."""
    return f"""(
        SELECT s.search_id, c.*
        FROM (SELECT *, {tokenize_sql("term")} AS wanted FROM saved_searches) s
        JOIN (SELECT *, {TOKENS} AS tokens FROM {articles}) c ON c.search_date BETWEEN s.min_date AND s.max_date
        WHERE len(s.wanted) > 0 AND list_has_all(c.tokens, s.wanted))"""


def dashboard_sql(pub_info: str, pub_authors: str) -> str:
    """Return SQL that builds the three dashboard panels from the given publication and author relations."""
    return f"""
        SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY n DESC, label)::INT AS position,
               label, n, detail
        FROM (SELECT 'month' AS panel, pub_period AS label, count(*) AS n, NULL AS detail FROM {pub_info} GROUP BY 2
              UNION ALL SELECT 'country', country, count(*), NULL FROM {pub_info} GROUP BY 2
              UNION ALL SELECT 'author', author, count(*), min(affiliation)
                        FROM {pub_authors} WHERE author IS NOT NULL GROUP BY 2)
        QUALIFY position <= {PANEL_SIZE}"""
