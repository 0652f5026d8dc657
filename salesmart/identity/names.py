"""Repair names that have been split, truncated or overwritten by digits and symbols.

A run of invalid characters inside a word may be an insertion, or may replace a space or a letter.
Each candidate repair is scored by the frequency of its words in valid names and email local parts,
times the frequency of that corruption type. The latter is estimated from the cases confirmed by the
customer's own email. Every step is a join or an aggregation, so the vocabulary can be of any size.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import ALL_LETTERS, UNKNOWN
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize

# A run of non-letters that is not just apostrophes and hyphens. It is replaced by the gap marker.
_INVALID_CHARS_PATTERN = f"['-]*+[^{ALL_LETTERS}'-][^{ALL_LETTERS}]*+"
_GAP_MARKER = "?"
# Candidate replacements for a gap, by corruption type.
_GAP_REPLACEMENTS = {
    "inserted": [""],
    "for_space": [" "],
    "for_letter": list(ascii_lowercase),
}
# Smoothing pseudocount for unseen words, split across the candidates of one corruption type.
_UNSEEN_WORD_COUNT = 0.5
# Score multiplier that penalizes candidates with irregular capitalization.
_IRREGULAR_CASE_WEIGHT = 0.01
# Ordered from weakest to strongest. A name gets the weakest evidence level among its words.
_EVIDENCE_LEVELS = ("GUESS", "VOCABULARY", "OWN_EMAIL", "SPELLING")


def repair_names(
    customers: DataFrame, records: DataFrame, max_tag_letters: int = 4
) -> DataFrame:
    """Return each customer with a ``repaired_name`` and the ``evidence`` for it.

    The evidence is INTACT (nothing to repair), SPELLING (only accents restored or symbols dropped
    between words), OWN_EMAIL, VOCABULARY or GUESS (how a corrupted word was resolved), OTHER_RECORD
    or MAILBOX (the source of a missing name), or NONE. An email local part often has a tag appended
    directly to the surname, so suffixes of up to ``max_tag_letters`` letters are tried as tags.
    """
    vocabulary = materialize(_build_vocabulary(records), "vocabulary")
    customers = customers.select(
        "customer_id", "customer_name_raw", "customer_name", "email"
    )
    customers = materialize(customers, "names")
    is_intact = F.col("customer_name").eqNullSafe(F.col("customer_name_raw"))
    has_letters = F.col("customer_name_raw").rlike(r"\p{L}").eqNullSafe(True)
    repairs = _repair_corrupted_names(
        customers.filter(~is_intact & has_letters), vocabulary
    ).unionByName(
        _recover_missing_names(
            customers.filter(~has_letters), records, vocabulary, max_tag_letters
        )
    )
    return customers.join(repairs, "customer_id", "left").select(
        "customer_id",
        "customer_name_raw",
        "customer_name",
        F.coalesce("repaired_name", "customer_name").alias("repaired_name"),
        F.coalesce("evidence", F.when(is_intact, "INTACT").otherwise("NONE")).alias(
            "evidence"
        ),
    )


def _extract_email_words() -> Column:
    """Split the part of an email before its first digit, '+' or '@' into words."""
    prefix = F.regexp_extract("email", r"\A([^0-9@+]*+)[^@]*+@", 1)
    return F.array_remove(F.split(prefix, f"[^{ALL_LETTERS}]+"), "")


def _has_valid_name() -> Column:
    return (F.col("customer_name_quality_flag") == "VALID") & (
        F.col("customer_name") != UNKNOWN
    )


def _build_vocabulary(records: DataFrame) -> DataFrame:
    """Count word occurrences in valid names and email local parts, skipping each email's last word."""
    name_words = F.when(_has_valid_name(), F.split(F.lower("customer_name"), "[ -]"))
    email_words = F.filter(
        _extract_email_words(),
        lambda _, i: i < F.array_size(_extract_email_words()) - 1,
    )
    words = F.flatten(F.array_compact(F.array(name_words, email_words)))
    occurrences = records.select(F.explode(words).alias("word"))
    return occurrences.groupBy("word").agg(F.count("*").alias("seen"))


def _repair_corrupted_names(customers: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Repair names word by word."""
    tokens = F.split(F.regexp_replace("customer_name_raw", " +- +", "-"), " +")
    email_text = F.concat_ws(" ", F.lit(""), _extract_email_words()).alias("mailbox")
    words = (
        customers.select(
            "customer_id", email_text, F.posexplode(tokens).alias("place", "raw")
        )
        .withColumn(
            "gapped",
            F.trim(
                F.regexp_replace("raw", _INVALID_CHARS_PATTERN, _GAP_MARKER),
                F.lit(_GAP_MARKER),
            ),
        )
        .filter(F.col("gapped").rlike(r"\p{L}"))
    )
    has_gap = F.col("gapped").contains(_GAP_MARKER)
    intact_words = words.filter(~has_gap).select(
        "customer_id", "place", "gapped", F.lit(_EVIDENCE_LEVELS.index("SPELLING"))
    )
    repaired_words = _select_best_candidates(words.filter(has_gap), vocabulary).union(
        intact_words
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "reading")))[
        "reading"
    ]
    return repaired_words.groupBy("customer_id").agg(
        F.concat_ws(" ", ordered_words).alias("repaired_name"),
        F.lit(list(_EVIDENCE_LEVELS))[F.min("strength")].alias("evidence"),
    )


def _select_best_candidates(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the most likely repair (``reading``) of each corrupted word and its evidence ``strength``."""
    replacement_structs = [
        f"struct('{corruption_type}' AS kind, '{replacement}' AS filling, {len(replacements)} AS options)"
        for corruption_type, replacements in _GAP_REPLACEMENTS.items()
        for replacement in replacements
    ]
    cased_replacement = F.expr("IF(gapped = upper(gapped), upper(filling), filling)")
    candidates = (
        words.selectExpr("*", f"inline(array({', '.join(replacement_structs)}))")
        .withColumn(
            "reading", F.replace("gapped", F.lit(_GAP_MARKER), cased_replacement)
        )
        .withColumn(
            "confirmed", F.contains("mailbox", F.concat(F.lit(" "), F.lower("reading")))
        )
        .withColumn("word", F.explode(F.split(F.lower("reading"), "[ -]")))
    )
    candidates = materialize(
        lookup_join(candidates, vocabulary, "word")
        .groupBy("customer_id", "place", "kind", "options", "reading", "confirmed")
        .agg(F.min(F.zeroifnull("seen")).alias("seen")),
        "readings",
    )
    # One row per corruption type, so at most three rows to broadcast.
    corruption_counts = candidates.groupBy("kind").agg(
        (F.count_if("confirmed") + 1).alias("cases")
    )
    # A capital follows a replaced space, so capitalization distinguishes two unseen candidates.
    has_irregular_case = F.col("reading").rlike(r"\A\p{Lu}.*(?: \p{Ll}|\p{Ll}\p{Lu})")
    prior = F.col("cases") * F.when(
        has_irregular_case, _IRREGULAR_CASE_WEIGHT
    ).otherwise(1)
    score = prior * (F.col("seen") + _UNSEEN_WORD_COUNT / F.col("options"))
    strength = (
        F.when(F.col("confirmed"), _EVIDENCE_LEVELS.index("OWN_EMAIL"))
        .when(F.col("seen") > 0, _EVIDENCE_LEVELS.index("VOCABULARY"))
        .otherwise(_EVIDENCE_LEVELS.index("GUESS"))
    )
    best = F.max(
        F.struct(
            "confirmed", score.alias("score"), "reading", strength.alias("strength")
        )
    )
    return (
        candidates.join(F.broadcast(corruption_counts), "kind")
        .groupBy("customer_id", "place")
        .agg(best["reading"].alias("reading"), best["strength"].alias("strength"))
    )


def _recover_missing_names(
    customers: DataFrame,
    records: DataFrame,
    vocabulary: DataFrame,
    max_tag_letters: int,
) -> DataFrame:
    """Recover a missing name from the customer's other records, or else from an email only they use."""
    names_from_records = (
        records.filter(_has_valid_name())
        .groupBy("customer_id")
        .agg(F.min("customer_name").alias("recorded"))
        .join(customers, "customer_id", "left_semi")
    )
    unshared_emails = (
        records.filter("email_quality_flag = 'VALID'")
        .groupBy("email")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("customer_id").alias("greatest"),
        )
        .filter("customer_id = greatest")
    )
    surname_candidates = (
        customers.join(unshared_emails, ["email", "customer_id"], "left_semi")
        .select("customer_id", _extract_email_words().alias("words"))
        .filter("array_size(words) > 1")
        .withColumn("tag", F.explode(F.sequence(F.lit(0), F.lit(max_tag_letters))))
        .withColumn("last_word", F.element_at("words", -1))
        .withColumn("word", F.expr("left(last_word, length(last_word) - tag)"))
    )
    name = F.expr(
        "initcap(concat_ws(' ', slice(words, 1, array_size(words) - 1), word))"
    )
    names_from_emails = (
        lookup_join(surname_candidates, vocabulary, "word")
        .filter("tag = 0 OR (seen > 0 AND length(word) > 2 * tag)")
        .groupBy("customer_id")
        .agg(F.min_by(name, F.struct(F.col("seen").isNull(), "tag")).alias("spelled"))
    )
    return names_from_records.join(names_from_emails, "customer_id", "full").select(
        "customer_id",
        F.coalesce("recorded", "spelled").alias("repaired_name"),
        F.when(F.col("recorded").isNull(), "MAILBOX")
        .otherwise("OTHER_RECORD")
        .alias("evidence"),
    )
