"""Field accessors and completeness checks for nested article records."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_abstract(sections: Column | str = "abstract_sections") -> Column:
    """Return the first abstract section, or null if there is none."""
    return F.get(sections, 0)


def author_name(fore_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate forename and last name. Return null if either is missing, e.g. for group authors."""
    return F.concat(fore_name, F.lit(" "), last_name)


def last_affiliation(affiliations: Column | str) -> Column:
    """Return the last listed affiliation, or null if there is none."""
    return F.try_element_at(affiliations, F.lit(-1))


def missing_field_conditions() -> dict[str, Column]:
    """Return a null check for each required field. Empty values do not count as missing."""
    return {
        "title": F.col("title").isNull(),
        "issue_date": F.col("issue_date").isNull(),
        "authors": F.col("authors").isNull(),
        "abstract": first_abstract().isNull(),
        "country": F.col("country").isNull(),
    }


def is_complete(require_keywords: bool = False) -> Column:
    """Check that the record has all required fields and, optionally, a keyword list. Never returns null."""
    has_required_fields = ~reduce(operator.or_, missing_field_conditions().values())
    if require_keywords:
        return (
            has_required_fields
            & F.col("keyword_lists").isNotNull()
            & (F.size("keyword_lists") > 0)
        )
    return has_required_fields


def missing_fields() -> Column:
    """Return the names of the missing required fields as a comma-separated string."""
    return F.concat_ws(
        ",",
        *(
            F.when(is_missing, field)
            for field, is_missing in missing_field_conditions().items()
        )
    )
