"""Brute-force reference implementations of the queries that cannot be expressed in SQL.

Each function named after a query takes the input table directory and returns that query's expected rows.
"""

import calendar
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, permutations
from xml.etree import ElementTree

import numpy as np
import regex

from tests.support.rows import read_rows


def _parse_xml(text):
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None


def _extract_text(element):
    if element is None:
        return None
    inner_xml = (
        f"<{child.tag}>{_extract_text(child)}</{child.tag}>{child.tail or ''}"
        for child in element
    )
    return (element.text or "") + "".join(inner_xml)


def _parse_search_date(year, month, day):
    month = {calendar.month_abbr[i]: str(i) for i in range(1, 13)}.get(month, month)
    parts = [year, "1" if month is None else month, "1" if day is None else day]
    if year is None or not re.fullmatch(
        "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "/".join(parts)
    ):
        return None
    try:
        return date(*map(int, parts))
    except ValueError:
        return None


def _parse_author(element):
    tags = {"last_name": "LastName", "fore_name": "ForeName"}
    tags |= {"collective_name": "CollectiveName", "identifier": "Identifier"}
    affiliations = [
        _extract_text(node) for node in element.findall("AffiliationInfo/Affiliation")
    ]
    return {name: _extract_text(element.find(tag)) for name, tag in tags.items()} | {
        "affiliations": affiliations
    }


def _parse_record(fragment):
    inner_xml, closing_tag, _ = fragment.partition("</IndexedArticle>")
    root = _parse_xml(f"<IndexedArticle>{inner_xml}{closing_tag}")
    if root is None or root.find("MedlineCitation/PMID") is None:
        return None
    find = root.find("MedlineCitation").find

    def parse_children(path, tag, parse):
        return (
            None
            if find(path) is None
            else [parse(child) for child in find(path).findall(tag)]
        )

    pub_date = find("Article/Journal/JournalIssue/PubDate")
    tags = {"year": "Year", "month": "Month", "day": "Day", "free_text": "MedlineDate"}
    issue = (
        None
        if pub_date is None
        else {name: _extract_text(pub_date.find(tag)) for name, tag in tags.items()}
    )
    return {
        "article_id": _extract_text(find("PMID")),
        "search_date": issue
        and _parse_search_date(issue["year"], issue["month"], issue["day"]),
        "title": _extract_text(find("Article/ArticleTitle")),
        "abstract_sections": parse_children(
            "Article/Abstract", "AbstractText", _extract_text
        ),
        "journal": _extract_text(find("Article/Journal/Title")),
        "country": _extract_text(find("MedlineJournalInfo/Country")),
        "issue_date": issue,
        "authors": parse_children("Article/AuthorList", "Author", _parse_author),
        "keyword_lists": [
            [_extract_text(keyword) for keyword in keyword_list.findall("Keyword")]
            for keyword_list in root.findall("MedlineCitation/KeywordList")
        ],
    }


def _parse_records(body):
    return [
        _parse_record(fragment)
        for fragment in (body or "").split("<IndexedArticle>")[1:]
    ]


def _read_fetched_records(folder):
    responses = read_rows(folder, "fetch_responses")
    return [
        (response, record)
        for response in responses
        for record in _parse_records(response["body"])
        if record
    ]


def _read_listed_ids(folder):
    for response in read_rows(folder, "search_responses"):
        root = _parse_xml(response["body"])
        if root is not None and root.tag == "eSearchResult":
            yield from (
                (response, entry.text)
                for entry in root.findall("IdList/Id")
                if entry.text
            )


def is_complete(record):
    abstract = (record["abstract_sections"] or [None])[0]
    return None not in (
        record["title"],
        record["issue_date"],
        record["authors"],
        record["country"],
        abstract,
    )


def row_counts(record):
    return {
        "author_rows": len(record["authors"] or [None]),
        "keyword_rows": sum(
            len(keywords or [None]) for keywords in record["keyword_lists"] or [None]
        ),
    }


def read_latest_articles(folder):
    versions = sorted(read_rows(folder, "articles"), key=lambda row: row["received_at"])
    return list({row["article_id"]: row for row in versions}.values())


def tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def article_tokens(record):
    return tokens(
        " ".join(filter(None, [record["title"], *(record["abstract_sections"] or [])]))
    )


def scan_articles_xml(folder):
    return [
        {"run_date": response["run_date"]} | record
        for response, record in _read_fetched_records(folder)
    ]


def xml_to_articles(folder):
    def select_author_fields(author):
        return {
            name: author[name] for name in ("last_name", "fore_name", "affiliations")
        }

    return [
        {"response_id": response["response_id"]}
        | {
            name: record[name]
            for name in ("article_id", "title", "abstract_sections", "country")
        }
        | {
            f"issue_{part}": (record["issue_date"] or {}).get(part)
            for part in ("year", "month")
        }
        | {
            "search_date": record["search_date"],
            "authors": record["authors"]
            and [select_author_fields(author) for author in record["authors"]],
            "keyword_lists": record["keyword_lists"],
        }
        for response, record in _read_fetched_records(folder)
    ]


def validate_fetch_responses(folder):
    for response in read_rows(folder, "fetch_responses"):
        body = response["body"] or ""
        records = _parse_records(response["body"])
        status_checks = {
            "empty": not body,
            "error": "<ERROR>" in body,
            "truncated": "</IndexedArticleSet>" not in body,
            "damaged": None in records,
            "ok": True,
        }
        yield {
            "response_id": response["response_id"],
            "run_date": response["run_date"],
            "status": next(
                status for status, applies in status_checks.items() if applies
            ),
            "good_records": len(records) - records.count(None),
            "bad_records": records.count(None),
            "book_records": body.count("<IndexedBookArticle>"),
        }


def _group_timestamps(pairs):
    timestamps = defaultdict(list)
    for response, article_id in pairs:
        timestamps[response["run_date"], article_id].append(response["received_at"])
    return timestamps


def _fetch_times(folder):
    return _group_timestamps(
        (response, record["article_id"])
        for response, record in _read_fetched_records(folder)
    )


def parse_search_responses(folder):
    return [
        {
            "run_date": run_date,
            "article_id": article_id,
            "times_listed": len(timestamps),
            "first_listed_at": min(timestamps),
        }
        for (run_date, article_id), timestamps in _group_timestamps(
            _read_listed_ids(folder)
        ).items()
    ]


def stream_fetch_reconcile(folder):
    fetched = _fetch_times(folder)
    for (run_date, article_id), timestamps in _group_timestamps(
        _read_listed_ids(folder)
    ).items():
        fetched_at = min(fetched[run_date, article_id], default=None)
        yield {
            "run_date": run_date,
            "article_id": article_id,
            "listed_at": min(timestamps),
            "fetched_at": fetched_at,
        }


def fetch_counts(folder):
    listed = _group_timestamps(_read_listed_ids(folder))
    fetched = _fetch_times(folder)
    for run_date in {
        row["run_date"]
        for name in ("search_responses", "fetch_responses")
        for row in read_rows(folder, name)
    }:
        requested_counts, fetched_counts = (
            {
                key: len(timestamps)
                for key, timestamps in source.items()
                if key[0] == run_date
            }
            for source in (listed, fetched)
        )
        yield {
            "run_date": run_date,
            "requested": sum(requested_counts.values()),
            "fetched": sum(fetched_counts.values()),
            "missing": len(requested_counts.keys() - fetched_counts.keys()),
            "unrequested": len(fetched_counts.keys() - requested_counts.keys()),
        }


def refetch_requests(folder):
    fetched_ids = {record["article_id"] for _, record in _read_fetched_records(folder)}
    first_run_dates = {}
    for run_date, article_id in sorted(_group_timestamps(_read_listed_ids(folder))):
        if article_id not in fetched_ids:
            first_run_dates.setdefault(article_id, run_date)
    return [
        {"request_id": i // 200 + 1, "article_id": article_id, "run_date": run_date}
        for i, (article_id, run_date) in enumerate(first_run_dates.items())
    ]


def load_fetched_xml(folder):
    counts = defaultdict(Counter)
    for response, record in _read_fetched_records(folder):
        if is_complete(record):
            counts[response["run_date"], record["article_id"]].update(
                {"info_rows": 1} | row_counts(record)
            )
    return [
        {"run_date": run_date, "article_id": article_id, **table_counts}
        for (run_date, article_id), table_counts in counts.items()
    ]


stream_ingest_xml = load_fetched_xml


def _period(issue):
    month_start = issue["month"] is not None and _parse_search_date(
        issue["year"], issue["month"], None
    )
    month = {calendar.month_abbr[i]: f"{i:02}" for i in range(1, 13)}.get(
        issue["month"], issue["month"]
    )
    return month_start.isoformat()[:7] if month_start else f"{issue['year']}-{month}"


def weekly_refresh(folder):
    refreshed_run_dates = {
        row["run_date"] for row in read_rows(folder, "fetch_responses")
    }

    def read_retained_rows(table, *columns):
        return [
            tuple(map(row.get, columns))
            for row in read_rows(folder, table)
            if row["run_date"] not in refreshed_run_dates
        ]

    info_rows = read_retained_rows("pub_info", "pub_period", "country")
    author_rows = read_retained_rows("pub_authors", "author", "affiliation")
    for record in filter(
        is_complete, (record for _, record in _read_fetched_records(folder))
    ):
        info_rows.append((_period(record["issue_date"]), record["country"]))
        for author in record["authors"]:
            if None not in (author["fore_name"], author["last_name"]):
                author_rows.append(
                    (
                        f"{author['fore_name']} {author['last_name']}",
                        (author["affiliations"] or [None])[-1],
                    )
                )
    panels = {
        ("month", 13): Counter(period for period, _ in info_rows),
        ("country", 11): Counter(country for _, country in info_rows),
        ("author", 3): Counter(name for name, _ in author_rows if name is not None),
    }
    for (panel, limit), counts in panels.items():
        for position, label in enumerate(
            sorted(counts, key=lambda label: (-counts[label], label))[:limit], 1
        ):
            affiliations = [
                affiliation
                for name, affiliation in author_rows
                if panel == "author" and name == label and affiliation is not None
            ]
            detail = min(affiliations, default=None)
            yield {
                "panel": panel,
                "position": position,
                "label": label,
                "n": counts[label],
                "detail": detail,
            }


def weekly_refresh_from_files(folder):
    for row in weekly_refresh(folder):
        yield {
            "section": row["panel"],
            "label": row["label"],
            "n": row["n"],
            "position": row["position"],
        }
    for run_counts in fetch_counts(folder):
        for section in ("requested", "fetched"):
            yield {
                "section": section,
                "label": str(run_counts["run_date"]),
                "n": run_counts[section],
                "position": None,
            }


def count_shared_articles(rows, column):
    """Return the number of articles each non-null value of ``column`` shares with every other value."""
    values_by_article = defaultdict(set)
    for row in rows:
        if row[column] is not None:
            values_by_article[row["article_id"]].add(row[column])
    cooccurrences = {
        value: Counter() for values in values_by_article.values() for value in values
    }
    for values in values_by_article.values():
        for value, other in permutations(values, 2):
            cooccurrences[value][other] += 1
    return cooccurrences


def _distances(graph, origin):
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbor in graph[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def _components(graph):
    component_by_node = {}
    for node in sorted(graph):
        if node not in component_by_node:
            members = _distances(graph, node)
            component_by_node |= dict.fromkeys(members, (node, len(members)))
    return component_by_node


def coauthor_components(folder):
    components = _components(
        count_shared_articles(read_rows(folder, "pub_authors"), "author")
    )
    return [
        {"author": name, "component": root, "component_size": size}
        for name, (root, size) in components.items()
    ]


def collaboration_distance(folder):
    rows = read_rows(folder, "pub_authors")
    graph = count_shared_articles(rows, "author")
    counts = Counter(row["author"] for row in rows)
    hops = _distances(graph, min(graph, key=lambda name: (-counts[name], name)))
    return [{"author": name, "hops": hops.get(name)} for name in graph]


def author_pagerank(folder):
    full_graph = count_shared_articles(read_rows(folder, "pub_authors"), "author")
    graph = {name: neighbors for name, neighbors in full_graph.items() if neighbors}
    node_index = {name: i for i, name in enumerate(graph)}
    coefficients = np.eye(len(graph))
    for name, neighbors in graph.items():
        for neighbor, weight in neighbors.items():
            coefficients[node_index[neighbor], node_index[name]] -= (
                0.85 * weight / neighbors.total()
            )
    scores = np.linalg.solve(coefficients, np.full(len(graph), 0.15 / len(graph)))
    return [
        {"author": name, "score": float(score)} for name, score in zip(graph, scores)
    ]


def byline_entries(folder):
    return {
        (record["article_id"], author_no): entry
        for record in read_latest_articles(folder)
        for author_no, entry in enumerate(record["authors"] or [], 1)
        if entry and entry["last_name"] is not None
    }


def author_identity_clusters(folder):
    def build_match_keys(entry):
        name_key = entry["fore_name"] and (
            entry["last_name"].lower(),
            entry["fore_name"][0].lower(),
        )
        affiliation_keys = {
            (name_key, affiliation)
            for affiliation in entry["affiliations"] or []
            if name_key and affiliation
        }
        return affiliation_keys | ({entry["identifier"]} - {None, ""})

    match_keys = {
        key: build_match_keys(entry) for key, entry in byline_entries(folder).items()
    }
    graph = {key: [] for key in match_keys}
    for key, other_key in combinations(match_keys, 2):
        if match_keys[key] & match_keys[other_key]:
            graph[key].append(other_key)
            graph[other_key].append(key)
    columns = [
        "article_id",
        "author_no",
        "first_article_id",
        "first_author_no",
        "n_entries",
    ]
    return [
        dict(zip(columns, (*key, *root, size)))
        for key, (root, size) in _components(graph).items()
    ]


def top_persons(folder):
    entries = byline_entries(folder)
    articles_by_person = defaultdict(set)
    for row in author_identity_clusters(folder):
        articles_by_person[row["first_article_id"], row["first_author_no"]].add(
            row["article_id"]
        )
    for position, key in enumerate(
        sorted(
            articles_by_person, key=lambda key: (-len(articles_by_person[key]), key)
        )[:10],
        1,
    ):
        yield {
            "position": position,
            "fore_name": entries[key]["fore_name"],
            "last_name": entries[key]["last_name"],
            "affiliation": (entries[key]["affiliations"] or [None])[-1],
            "n_articles": len(articles_by_person[key]),
        }
