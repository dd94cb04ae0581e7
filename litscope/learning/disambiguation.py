"""Author disambiguation, trained on the author entries that have a registry identifier.

Each entry has match keys, such as its full name or its last name plus institution. Labelled entries determine
the reliability of each key type and the candidate identifier for each key. Unlabelled entries are then resolved
by a weighted vote over their keys. All statistics are aggregated per key, which avoids pairwise comparison of
authors with the same name.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.text import normalize_text
from litscope.operators.identity import personal_entries
from litscope.operators.institutions import with_institution
from litscope.operators.reports import count_by
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import materialize

# The columns that make up each type of match key.
MATCH_KEYS = {
    "name": ["last", "fore"],
    "name at institution": ["last", "fore", "institution"],
    "initial at institution": ["last", "initial", "institution"],
    "last name at institution": ["last", "institution"],
}
# Minimum vote total to assign an identifier. One unambiguous key of a reliable type is just enough.
MIN_VOTE_SCORE = 0.55

_ENTRY_KEY = ["article_id", "author_no"]


class DisambiguationResult(NamedTuple):
    entries: DataFrame
    """``article_id``, ``author_no`` and a ``person`` label."""
    evaluation: DataFrame
    """Pairwise F1 on the held-out identifiers, for the ``model`` and the exact-name ``baseline``."""


def _extract_match_keys(entries: DataFrame) -> DataFrame:
    """Return one row per author entry and distinct match key, with the key's hash in ``clue``."""
    exploded = entries.withColumn("affiliation", F.explode_outer("affiliations")).drop(
        "affiliations"
    )
    affiliations = with_institution(exploded.select("affiliation").distinct())
    institutions = materialize(
        affiliations.select(
            "affiliation", F.nullif("name_key", F.lit("")).alias("institution")
        )
    )
    key_exprs = (
        F.when(
            F.concat(*columns).isNotNull(),
            F.struct(
                F.lit(key_type).alias("kind"),
                F.xxhash64(F.lit(key_type), *columns).alias("clue"),
            ),
        )
        for key_type, columns in MATCH_KEYS.items()
    )
    return (
        lookup_join(exploded, institutions, ["affiliation"], "left")
        .withColumn("initial", F.substring("fore", 1, 1))
        .select(*_ENTRY_KEY, "label", F.inline(F.array_compact(F.array(*key_exprs))))
        .distinct()
    )


def _compute_key_votes(match_keys: DataFrame) -> DataFrame:
    """Return the most frequent identifier and the vote weight for each match key of the labelled entries."""
    n = F.col("n")
    key_stats = materialize(
        count_by(match_keys.where(F.col("label").isNotNull()), "kind", "clue", "label")
        .groupBy("kind", "clue")
        .agg(
            F.max(F.struct("n", "label"))["label"].alias("candidate"),
            F.max("n").alias("support"),
            F.sum("n").alias("n"),
            F.count("*").alias("n_persons"),
            F.sum(n.cast("double") * (n - 1)).alias("agreeing"),
        )
    )
    # Probability that two entries sharing a key are the same person, averaged over the keys of each type.
    agreement = F.avg(F.try_divide("agreeing", n.cast("double") * (n - 1)))
    type_reliability = key_stats.groupBy("kind").agg(
        F.coalesce(agreement, F.lit(1.0)).alias("reliability")
    )
    # Discount shared keys: each additional person seen with a key makes another, unseen person more likely.
    vote = F.col("reliability") * F.col("support") / (n + F.col("n_persons") - 0.5)
    return key_stats.join(F.broadcast(type_reliability), "kind").select(
        "clue", "candidate", "n_persons", vote.alias("vote")
    )


def _assign_person_ids(match_keys: DataFrame, key_votes: DataFrame) -> DataFrame:
    """Assign each entry its own identifier, falling back to the top-voted candidate and then a name-based id.

    Names shared by several identified persons are split by institution. An entry with such a name and no
    institution gets a unique id.
    """
    key_type = F.col("kind")
    fallbacks = {
        "by_name": F.when(
            (key_type == "name") & (F.coalesce("n_persons", F.lit(0)) < 2),
            F.col("clue"),
        ),
        "by_place": F.when(key_type == "name at institution", F.col("clue")),
    }
    best_candidates = (
        lookup_join(match_keys, key_votes, ["clue"], "left")
        .groupBy(*_ENTRY_KEY, "label", "candidate")
        .agg(
            F.round(F.sum("vote"), 9).alias("votes"),
            *(F.min(key).alias(name) for name, key in fallbacks.items()),
        )
        .groupBy(*_ENTRY_KEY, "label")
        .agg(
            F.max(F.struct("votes", "candidate")).alias("best"),
            *(F.min(name).alias(name) for name in fallbacks),
        )
    )
    identifier = F.coalesce(
        "label", F.when(F.col("best.votes") >= MIN_VOTE_SCORE, F.col("best.candidate"))
    )
    person_id = F.coalesce(
        F.concat(F.lit("id:"), identifier),
        F.concat(F.lit("name:"), F.hex(F.coalesce(*fallbacks))),
        F.concat_ws(":", F.lit("entry"), *_ENTRY_KEY),
    )
    return best_candidates.select(*_ENTRY_KEY, person_id.alias("person"))


def pairwise_f1(predictions: DataFrame) -> DataFrame:
    """Compute the pairwise F1 of ``guess`` against ``truth`` for each ``method``, using cluster sizes."""
    cluster_sizes = predictions.groupingSets(
        [["method", "guess", "truth"], ["method", "guess"], ["method", "truth"]],
        "method",
        "guess",
        "truth",
    ).agg(F.count("*").cast("double").alias("n"), (F.grouping_id() == 0).alias("both"))
    n_pairs = F.col("n") * (F.col("n") - 1) / 2
    f1 = F.try_divide(
        2 * F.sum(F.when(F.col("both"), n_pairs)),
        F.sum(F.when(~F.col("both"), n_pairs)),
    )
    return cluster_sizes.groupBy("method").agg(f1.alias("f1"))


def disambiguate_authors(
    articles: DataFrame, is_held_out: Column
) -> DisambiguationResult:
    """Assign a person id to every author entry that has a last name.

    Identifiers from articles matching ``is_held_out`` are used only for evaluation.
    """
    identifier = F.nullif("identifier", F.lit(""))
    entries = materialize(
        personal_entries(articles).select(
            *_ENTRY_KEY,
            normalize_text("last_name").alias("last"),
            F.coalesce(normalize_text("fore_name"), F.lit("")).alias("fore"),
            "affiliations",
            F.when(~is_held_out, identifier).alias("label"),
            F.when(is_held_out, identifier).alias("truth"),
            F.when(is_held_out, F.to_json(F.struct("fore_name", "last_name"))).alias(
                "baseline"
            ),
        )
    )
    match_keys = materialize(_extract_match_keys(entries.drop("truth", "baseline")))
    persons = materialize(
        _assign_person_ids(match_keys, materialize(_compute_key_votes(match_keys)))
    )
    held_out = entries.where(F.col("truth").isNotNull()).join(
        persons.withColumnRenamed("person", "model"), _ENTRY_KEY
    )
    return DisambiguationResult(
        persons,
        pairwise_f1(
            held_out.unpivot("truth", ["model", "baseline"], "method", "guess")
        ),
    )
