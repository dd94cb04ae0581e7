"""Parse free-text affiliations such as ``Dept. of Surgery, North Univ., Leeds, UK. Contact: ...``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from litscope.functions.text import normalize_text

# Maps abbreviations and spelling variants to their canonical form.
ABBREVIATION_EXPANSIONS = {
    "acad": "academy",
    "center": "centre",
    "clin": "clinic",
    "coll": "college",
    "ctr": "centre",
    "dep": "department",
    "dept": "department",
    "div": "division",
    "fac": "faculty",
    "gen": "general",
    "hosp": "hospital",
    "inst": "institute",
    "lab": "laboratory",
    "med": "medical",
    "natl": "national",
    "res": "research",
    "sch": "school",
    "st": "saint",
    "univ": "university",
}
STOP_WORDS = ["and", "of", "the"]

# Keywords that classify an affiliation part as a subunit, a possibly independent organization or an institution.
_SUBUNIT_PATTERN = r"(?iU)\b(dep|depart\w+|dept|div|division|fac|faculty|group|program(me)?|section|service|unit)\b"
_ORGANIZATION_PATTERN = r"(?iU)\b(acad|academy|cent(er|re|ro)|clin|clinic|ctr|foundation|inst|institut\w*|lab|laboratory|sch|school)\b"
_INSTITUTION_PATTERN = r"(?iU)\b(coll|college|hosp|hospitals?|univ|universi\w+)\b"
_CONTACT_INFO_PATTERN = r"(?is)\b(contact|correspondence|e-?mail|electronic address|fax|phone|tel)\.?\s*:.*|(?<!\S)[^\s@]++@\S+"


def split_affiliation(affiliation: Column | str) -> Column:
    """Split on commas and semicolons after removing contact details, extra whitespace and the trailing period."""
    text = F.regexp_replace(
        F.regexp_replace(affiliation, _CONTACT_INFO_PATTERN, ""), r"(?U)\s+", " "
    )
    return F.array_remove(F.split(F.btrim(text, F.lit(" .")), " ?[,;] ?"), "")


def institution_part_index(parts: Column) -> Column:
    """Return the index of the part most likely to name a top-level institution. Ties go to the first part."""

    def score(part: Column) -> Column:
        return (
            F.when(
                part.rlike(_SUBUNIT_PATTERN),
                F.when(part.rlike(_INSTITUTION_PATTERN), 2).otherwise(0),
            )
            .when(part.rlike(_INSTITUTION_PATTERN), 4)
            .when(part.rlike(_ORGANIZATION_PATTERN), 3)
            .otherwise(1)
        )

    sort_keys = F.transform(
        parts, lambda part, index: F.struct(-score(part), index.alias("place"))
    )
    return F.array_min(sort_keys)["place"]


def name_key(name: Column | str) -> Column:
    """Build a match key that expands abbreviations and ignores case, accents, punctuation, stop words and word order."""
    expansions = F.map_from_arrays(
        F.lit(list(ABBREVIATION_EXPANSIONS)),
        F.lit(list(ABBREVIATION_EXPANSIONS.values())),
    )
    words = F.filter(
        F.split(normalize_text(F.regexp_replace(name, "['’]", "")), " "),
        lambda word: ~word.isin(STOP_WORDS),
    )
    expanded_words = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(expansions, word), word)
    )
    return F.array_join(F.sort_array(expanded_words), " ")
