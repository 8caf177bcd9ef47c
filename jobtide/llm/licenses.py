"""Licence detection with sentence rules (German, Manabe and Inoue, 2010), using built-in expressions and no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.license_rules import (
    CATEGORIES,
    NEGATED_GRANT_PATTERN,
    LEGAL_TERMS_PATTERN,
    LEGAL_PREFILTER_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"
DENIED = "denied"
RESERVED = "rights-reserved"

# A sentence ends at terminal punctuation (except in "v."), at a blank line, or before a line that starts a notice.
# Other newlines are treated as line wrapping, as in a source file's header comment.
SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r#*/;-]*\n|\n(?=[ \t#*/;-]*(?:Copyright|SPDX|Licen[sc]ed? ?(?::|under)))"


def scan_licenses(
    documents: DataFrame,
    text_col: str = "text",
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Annotate each row with the licences declared anywhere in its text.

    Sentences containing legal terms are normalised and mapped to identifiers, and the sequence of identifiers is
    matched against `rules` in order. These columns are added, replacing any of the same name:

    - `sentence_ids`: the identifiers in text order. A legal sentence that matches no pattern is `unknown`
      and one that says the work is *not* under a licence is `denied`; rule matching skips both.
    - `licenses`: the distinct licences found, in rule order. Reserved rights are reported only when no licence
      is granted, since open licences often begin by reserving them.
    - `license_category`: the most restrictive category among the licences. Falls back to `proprietary` for
      reserved rights, then `unknown` for other legal sentences, then `none`.

    Null or empty text yields empty arrays and `none`. Duplicate rows are each scanned and returned.
    """
    sentence_ids = F.col("sentence_ids")
    matched_rules = F.col("licenses")
    has_grant = F.size(matched_rules) > 0
    has_reserved_rights = F.array_contains(sentence_ids, RESERVED)
    strictest_category = F.array_max(matched_rules)["category"]
    return (
        documents.withColumn(
            "sentence_ids", _extract_sentence_ids(F.col(text_col), sentence_patterns)
        )
        .withColumn("licenses", _match_rules(sentence_ids, rules))
        .withColumns(
            {
                "licenses": F.when(
                    has_reserved_rights & ~has_grant, F.lit(["all-rights-reserved"])
                ).otherwise(F.array_distinct(matched_rules["license"])),
                "license_category": F.when(has_grant, strictest_category)
                .when(has_reserved_rights, "proprietary")
                .when(F.size(sentence_ids) > 0, UNKNOWN)
                .otherwise("none"),
            }
        )
    )


def _extract_sentence_ids(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Map legal sentences to identifiers. Only the few texts that pass the prefilter are split into sentences."""
    prefilter = f"(?i){LEGAL_PREFILTER_PATTERN}"
    candidates = F.filter(
        F.split(text, SENTENCE_END_PATTERN), lambda sentence: sentence.rlike(prefilter)
    )
    matched_ids = F.transform(
        F.transform(candidates, _normalize_sentence),
        lambda sentence: _match_sentence_patterns(sentence, sentence_patterns),
    )
    sentence_ids = F.zip_with(candidates, matched_ids, _mark_unknown)
    return F.when(text.rlike(prefilter), F.flatten(sentence_ids)).otherwise(
        F.array().cast("array<string>")
    )


def _mark_unknown(sentence: Column, found: Column) -> Column:
    return F.when(
        (F.size(found) == 0) & sentence.rlike(f"(?i){LEGAL_TERMS_PATTERN}"),
        F.lit([UNKNOWN]),
    ).otherwise(found)


def _normalize_sentence(sentence: Column) -> Column:
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower(sentence), "licenc", "licens"), "©", " copyright "
    )
    return F.trim(F.regexp_replace(normalized, r"[^\p{L}0-9]+", " "))


def _match_sentence_patterns(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the identifiers of all matching patterns, left to right. One sentence may grant several licences."""
    positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in sentence_patterns.items()
    ]
    matches = F.sort_array(
        F.filter(F.array(*positions), lambda entry: entry["place"] > 0)
    )
    return F.when(sentence.rlike(NEGATED_GRANT_PATTERN), F.lit([DENIED])).otherwise(
        matches["name"]
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules. Each match is replaced by a placeholder so later rules cannot match across it."""
    rule_array = F.array(*map(_rule_literal, rules))
    joined_ids = F.array_join(
        F.array_remove(F.array_remove(sentence_ids, UNKNOWN), DENIED), "><"
    )
    empty_rules = F.slice(rule_array, 1, 0)

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.replace(state["rest"], rule["sequence"], F.lit("<>"))
        next_state = F.struct(
            remaining.alias("rest"),
            F.concat(state["matched"], F.array(rule)).alias("matched"),
        )
        return F.when(
            F.contains(state["rest"], rule["sequence"]), next_state
        ).otherwise(state)

    initial_state = F.struct(
        F.concat(F.lit("<"), joined_ids, F.lit(">")).alias("rest"),
        empty_rules.alias("matched"),
    )
    return F.when(
        F.size(sentence_ids) > 0,
        F.aggregate(rule_array, initial_state, apply_rule)["matched"],
    ).otherwise(empty_rules)


def _rule_literal(rule: LicenseRule) -> Column:
    return F.struct(
        F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
        F.lit(rule.category).alias("category"),
        F.lit(rule.license).alias("license"),
        F.lit("".join(f"<{name}>" for name in rule.sequence.split())).alias("sequence"),
    )
