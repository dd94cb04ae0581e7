"""Synthetic test data for every input table, dominated by edge-case values and skewed keys.

Some of the XML is intentionally malformed.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support.rows import (
    add_file,
    utc_timestamp,
    fetch_body,
    record_xml,
    response,
    search_body,
)

# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
LABELS = [
    "",
    " ",
    "Ab",
    "ab",
    "ab ",
    "é",
    "é",
    'say "x", y',
    "two\nlines",
    "～",
    "\U0001d4d0",
]
WORDS = [
    "COVID-19",
    "vaccine",
    "covid 19 Vaccine",
    "vaccines",
    "dose",
    "<i>trial</i>",
    "疫苗",
    "ДОЗА",
    "x²",
    "a_b",
    "--",
]
YEARS = [
    "2021",
    "2021",
    "2020",
    None,
    "",
    "21",
    "0000",
    "0001",
    "2021\n",
    "２０２１",
    "20211",
]
MONTHS = ["Mar", "03", "3", "12", "Dec", None, "", "mar", "MARCH", "Sept", "Spring"]
MONTHS += ["13", "00", "0", "003", "3 ", "3\n"]
FREE_TEXTS = [
    None,
    None,
    "2020 Dec-2021 Jan",
    "2021 nov",
    "2021  Nov",
    "2021 Winter",
    "0000 Jan",
    "2021 11",
]
RUN_DATES = [
    date(2021, 3, 1),
    *(date(2021, 3, 7) + timedelta(weeks=n) for n in (0, 1, 3, 43)),
    date(2022, 4, 3),
]
ORPHAN_RUN_DATES = [
    date(2021, 2, 1),
    date(2021, 3, 21),
    date(2021, 8, 1),
    date(2022, 5, 1),
]
SEARCH_DATES = [
    None,
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2021, 2, 28),
    date(2021, 3, 1),
    date(2021, 3, 21),
]
SEARCH_DATES += [
    date(2021, 12, 25) + timedelta(days=n) for n in (0, 1, 1, 4, 4, 8, 8, 9)
] + [date(2022, 2, 27)]
ARRIVALS = [
    "1969-12-31T23:30",
    "2021-03-14T23:59:59.999999",
    "2021-03-15",
    "2022-01-02T06:59:59.999999",
]
ARRIVALS += ["2022-01-02T07:00", "2022-01-02T07:00:00.000001", "2022-04-04T01:00"]


class _DataGenerator(Random):
    def maybe(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def several(self, make_item, max_size):
        return self.maybe(
            [
                self.maybe(make_item())
                for _ in range(self.choice([0, *range(1, max_size + 1), 1, max_size]))
            ]
        )

    def hot(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def text(self):
        return " ".join(self.choices(WORDS, k=self.randrange(7)))

    def entry(self):
        return {
            "last_name": self.maybe(
                self.hot("Reyes", ["REYES", "Lind", "Okoro", "Öst", ""])
            ),
            "fore_name": self.maybe(
                self.choice(["Ana", "a", "Bo", "Émile", "émile", "\U0001d4d0x", ""])
            ),
            "identifier": self.choice([None] * 30 + ["", *map(str, range(25))]),
            "affiliations": self.several(
                lambda: self.choice(["", *(f"Lab {n}" for n in range(40))]), 2
            ),
        }

    def fields(self):
        issue_date = {
            "year": self.choice(YEARS),
            "month": self.choice(MONTHS),
            "free_text": self.choice(FREE_TEXTS),
        }
        return {
            "search_date": self.choice(SEARCH_DATES),
            "title": self.maybe(self.hot("Editorial", [self.text()])),
            "abstract_sections": self.several(self.text, 4),
            "journal": self.maybe(self.choice(LABELS)),
            "country": self.maybe(self.hot("Northland", LABELS)),
            "issue_date": self.maybe(issue_date),
            "authors": self.several(self.entry, 4),
            "keyword_lists": self.several(
                lambda: self.several(lambda: self.choice(LABELS + WORDS), 3), 2
            ),
        }

    def articles(self):
        rows = []
        for article_id in range(200):
            fields = self.fields()
            for received_at in self.sample(ARRIVALS, self.choice([1, 1, 2, 4])):
                changed_fields = self.sample(sorted(fields), self.randrange(3))
                fields = fields | {name: self.fields()[name] for name in changed_fields}
                rows += [
                    {
                        "article_id": str(article_id),
                        "received_at": utc_timestamp(received_at),
                    }
                    | fields
                ] * self.choice([1, 1, 2])
        versions = [self.fields() for _ in range(3)]
        for second in range(150):
            received_at = utc_timestamp("2021-03-15") + timedelta(seconds=second)
            rows += [
                {"article_id": "hot", "received_at": received_at}
                | self.choice(versions)
            ] * 2
        return rows

    def history(self, n_rows, run_dates):
        rows = []
        for _ in range(n_rows):
            month = self.maybe(
                date(self.choice([2020, 2021, 2022]), self.choice([1, 2, 3, 7, 12]), 1),
                0.2,
            )
            article_id = self.hot(7, range(120))
            row = {
                "article_id": str(article_id),
                "run_date": self.choice(
                    [run_dates[article_id % len(RUN_DATES)]] * 12 + run_dates
                ),
                "title": self.choice(["Editorial", ""]),
                "abstract": self.choice(["", "Text."]),
                "country": self.hot("Northland", LABELS + ["Southland", "Westland"]),
                "pub_period": (
                    f"{month:%Y-%m}"
                    if month
                    else self.choice(["2021-None", "None-None"])
                ),
                "pub_month": month,
                "author": self.maybe(
                    self.hot("Ana Reyes", LABELS + [f"Name {n}" for n in range(250)])
                ),
                "affiliation": self.maybe(
                    self.choice(LABELS + ["North Lab.", "north  lab", "--"]), 0.3
                ),
                "keyword": self.maybe(
                    self.hot("covid-19", LABELS + [f"word {n}" for n in range(250)])
                ),
            }
            rows += [row] * self.choice([1, 1, 1, 2])
        return rows

    def old_rows(self, n_rows, titles):
        periods = [
            "2021-03",
            "2021-3",
            "2021-03-01 00:00:00",
            "2021-3-01 00:00:00",
            "2021-03-02 00:00:00",
        ]
        periods += [
            "2021-13",
            "2021-13-01 00:00:00",
            "2021-0",
            "21-3",
            "None-None",
            "2021-3\n",
            "",
        ]
        quoted_affiliations = [
            "'Lab'",
            '"Children\'s"',
            "''",
            '""',
            "",
            "'",
            "'Lab\"",
            "''Lab''",
            "Lab",
            "'a\nb'",
            "'Lab'\n",
        ]
        return [
            {
                "title": self.hot("Editorial", titles),
                "abstract": self.choice(["Text.", "Text.", "Text.", ""]),
                "country": self.choice(["Northland"] * 5 + [""]),
                "pub_date": self.choice(periods),
                "author": self.maybe(self.choice(LABELS)),
                "affiliation_info": self.choice(quoted_affiliations),
                "keyword": self.maybe(self.choice(LABELS)),
            }
            for _ in range(n_rows)
        ]

    def record(self):
        def make_element(tag, values):
            value = self.choice(values)
            return (
                ""
                if value is None
                else f"<{tag}>{value}</{tag}>" if value else f'<{tag} Note="x"/>'
            )

        day = make_element("Day", [None, "7", "07", "31", "32", "0", "", "x"])
        name = make_element("LastName", ["Reyes", "Öst", "", None]) + make_element(
            "ForeName", ["Ana", " Bo ", None]
        )
        affiliations = (
            "<AffiliationInfo><Affiliation>A &amp; B</Affiliation></AffiliationInfo>"
            * self.randrange(3)
        )
        author = f"\n <Author>{name}{make_element('Identifier', [None, 'R1'])}{affiliations}</Author>"
        keywords = [
            None,
            "",
            "\n ",
            "<Keyword>COVID-19 </Keyword><Keyword/><Keyword>&#201;t&#xE9;</Keyword>",
        ]
        sections = [
            "<AbstractText/>",
            '<AbstractText Label="AIM"> a\nb </AbstractText><AbstractText>c</AbstractText>',
        ]
        valid_xml = record_xml(
            str(self.hot(7, range(60))),
            title=make_element(
                "ArticleTitle",
                ["Plain", "<i>In</i> vivo Q<sub>2</sub> &lt; 3", " ", "", "疫苗", None],
            ),
            pub_date=make_element(
                "PubDate",
                [make_element("Year", YEARS) + make_element("Month", MONTHS) + day] * 8
                + [None],
            ),
            abstract=make_element("Abstract", sections * 4 + ["", None]),
            authors=make_element(
                "AuthorList", [author, author * 2, "<Author/>", "", "\n", None]
            ),
            country=make_element(
                "Country", ["Northland"] * 4 + ["Northland ", "", None]
            ),
            rest="<Other><PMID>999</PMID></Other>".join(
                make_element("KeywordList", keywords) for _ in range(2)
            ),
        )
        invalid_variants = [
            valid_xml[: len(valid_xml) // 2],
            valid_xml.removesuffix("</IndexedArticle>"),
            valid_xml.replace("</Journal>", "</Jornal>"),
            valid_xml.replace("<Other>", "<Other>4 & 5"),
            valid_xml.replace("</MedlineCitation>", "</MedlineCitation><b>"),
            valid_xml.replace("PMID", "Id", 2),
            valid_xml.replace("IndexedArticle", "IndexedBookArticle"),
            valid_xml.replace("IndexedArticle", "indexedarticle"),
        ]
        return self.choice([valid_xml] * 40 + invalid_variants)

    def responses(self, make_body, edge_case_bodies, run_dates):
        bodies = [make_body() for _ in range(25)]
        bodies += (
            [body[: self.randrange(len(body))] for body in bodies[:6]]
            + bodies[6:9]
            + edge_case_bodies
        )
        rows = [
            response(i, body, self.choice(run_dates[1:]), self.choice(ARRIVALS))
            for i, body in enumerate(bodies)
        ]
        return rows + [response(-1, None, run_dates[0]), response(-2, "", run_dates[0])]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    generator = _DataGenerator(seed)
    articles = generator.articles()
    titles = [row["title"] for row in articles[:150] if row["title"] is not None] + [
        "",
        "Unknown",
    ]
    terms = [
        "COVID-19 vaccine",
        "Vaccine vaccine 19",
        "доза",
        "疫苗 i",
        "x²",
        "b",
        " -- ",
        "",
        "absent dose",
    ]
    date_ranges = [
        (date(1, 1, 1), date(9999, 12, 31)),
        (date(2021, 12, 26), date(2022, 1, 2)),
    ]
    date_ranges.append((date(2022, 1, 2), date(2020, 1, 1)))
    searches = [
        {"term": term, "min_date": start, "max_date": end}
        for term in terms
        for start, end in date_ranges
    ]
    edge_case_pages = [
        search_body(),
        search_body("", " 7"),
        search_body("1") + "junk",
        search_body("2") * 2,
    ]
    edge_case_pages += [search_body("3").replace("eSearchResult", "Other")]
    edge_case_pages += ["<eSearchResult><ERROR>Busy</ERROR></eSearchResult>"]
    edge_case_pages += [
        search_body("71").replace(
            "\n<e", '\n<!DOCTYPE eSearchResult PUBLIC "a" "b">\n<e'
        )
        + "<!-- end -->"
    ]
    tables = {
        "articles": articles,
        "fetch_responses": generator.responses(
            lambda: fetch_body(
                *(generator.record() for _ in range(generator.randrange(12)))
            ),
            [
                "<eFetchResult><ERROR>Busy</ERROR></eFetchResult>",
                fetch_body("<ERROR>x</ERROR>", record_xml("70")),
            ],
            [date(2021, 3, 7), date(2022, 1, 2), date(2022, 1, 9)],
        ),
        "search_responses": generator.responses(
            lambda: search_body(*(str(generator.hot(7, range(80))) for _ in range(6))),
            edge_case_pages,
            [date(2022, 1, 23), date(2022, 1, 2), date(2022, 1, 16)],
        ),
        "id_requests": [
            {
                "request_id": generator.hot(1, range(30)),
                "article_id": generator.hot(
                    "hot", [None, "", " 1", "01", "1", "2", "x"]
                ),
            }
            for _ in range(150)
        ],
        "saved_searches": [
            {"search_id": i} | search for i, search in enumerate(searches)
        ],
        "pub_info": generator.history(250, RUN_DATES),
        "pub_authors": generator.history(600, RUN_DATES + ORPHAN_RUN_DATES),
        "pub_keywords": generator.history(600, RUN_DATES + ORPHAN_RUN_DATES),
        "old_pub_info": generator.old_rows(90, titles),
        "old_authors": generator.old_rows(120, titles),
        "old_keywords": generator.old_rows(120, titles),
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        for offset in range(3):
            add_file(folder, name, rows[offset::3])
