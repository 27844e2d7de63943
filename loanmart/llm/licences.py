"""Licence detection by sentence matching, using only built-in Spark functions.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010).
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from loanmart.llm import licence_catalog as catalog

UNKNOWN = "unknown"
# Do not split before a version number ("v. 2.0"), or on single newlines, since notices are wrapped.
_SENTENCE_END_PATTERN = r"[.!?][\"')]?\s++(?!\d\.\d)|\n[\h\r#*/;-]*+\n|:\h*+\r?\n"


def with_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = catalog.SENTENCE_PATTERNS,
    rules: Sequence[catalog.LicenceRule] = catalog.RULES,
    legal_fragments: Sequence[str] = catalog.LEGAL_FRAGMENTS,
    grant_phrases: Sequence[str] = catalog.GRANT_PHRASES,
) -> DataFrame:
    """Scan the full `text` of each row and add `licence_sentences`, `licences` and `usage`.

    `licence_sentences` lists the ids of the legal sentences in order, with `unknown` for those not
    in `sentence_patterns`. The `rules` are applied to that sequence in order, and `licences` lists
    the distinct matches in rule order. `usage` is their most restrictive usage category.

    A sentence is a candidate only if it contains the longest word of an entry in `legal_fragments`
    or `grant_phrases`, so every sentence pattern must require such a word. An unmatched candidate
    is labelled `unknown` if it contains a legal fragment and is otherwise ignored.

    Null or empty text produces empty arrays and a null `usage`. Rows are scanned independently with
    no shuffle, so duplicate rows get identical results and empty input returns an empty result.
    """
    # Prefilter on single words, which match the raw text regardless of line wrapping.
    keywords = sorted(
        {max(phrase.split(), key=len) for phrase in (*legal_fragments, *grant_phrases)}
    )

    def has_keyword(text: Column) -> Column:
        return _contains_any(text, keywords)

    def extract_candidates(text: Column) -> Column:
        return F.filter(split(text, _SENTENCE_END_PATTERN), has_keyword)

    def classify_sentence(raw: Column) -> Column:
        def match_patterns(normalised: Column) -> Column:
            is_legal = _contains_any(raw, legal_fragments) | _contains_any(
                normalised, legal_fragments
            )
            return _identify_sentence(normalised, sentence_patterns, is_legal)

        return transform(array(_normalise_sentence(raw)), match_patterns)[0]

    # Wrap an expression in a one-element array to evaluate it once, however often it is referenced.
    prefiltered_text = F.filter(array(lower("text")), has_keyword)
    candidates = flatten(transform(prefiltered_text, extract_candidates))
    sentence_ids = array_compact(transform(candidates, classify_sentence))
    matched_rules = col("licences")
    strictest_usage = get(
        lit(list(catalog.USAGE_CATEGORIES)), array_max(matched_rules["strictness"])
    )
    return (
        docs.withColumn("licence_sentences", sentence_ids)
        .withColumn("licences", _match_rules(col("licence_sentences"), rules))
        .withColumns(
            {
                "licences": array_distinct(matched_rules["licence"]),
                "usage": strictest_usage,
            }
        )
    )


def _contains_any(text: Column, fragments: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, fragments))


def _normalise_sentence(sentence: Column) -> Column:
    """Strip comment markers, punctuation and line breaks, and normalise spelling variants."""
    sentence = replace(sentence, lit("©"), lit(" copyright "))
    sentence = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in catalog.EQUIVALENT_PHRASES.items():
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _identify_sentence(
    sentence: Column, patterns: Mapping[str, str], is_legal: Column
) -> Column:
    matches = [
        when(sentence.rlike(rf"\b{pattern}\b"), name)
        for name, pattern in patterns.items()
    ]
    return coalesce(*matches, when(is_legal, UNKNOWN))


def _match_rules(sentence_ids: Column, rules: Sequence[catalog.LicenceRule]) -> Column:
    """Apply the rules in order, consuming matched sentences so later rules cannot reuse them."""
    rule_array = array(*map(_rule_to_struct, rules))
    empty_array = F.slice(rule_array, 1, 0)

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["left"], rule["pattern"], lit("<>"))
        matched_rules = array_append(state["fitted"], rule)
        next_state = struct(remaining.alias("left"), matched_rules.alias("fitted"))
        # Check for a substring first to avoid compiling the regex of a rule that cannot match.
        is_match = state["left"].contains(rule["needed"]) & rlike(
            state["left"], rule["pattern"]
        )
        return when(is_match, next_state).otherwise(state)

    id_sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial_state = struct(id_sequence.alias("left"), empty_array.alias("fitted"))
    matched_rules = aggregate(
        rule_array, initial_state, apply_rule, lambda state: state["fitted"]
    )
    return when(size(sentence_ids) > 0, matched_rules).otherwise(empty_array)


def _rule_to_struct(rule: catalog.LicenceRule) -> Column:
    pattern_parts = [
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in rule.sentences
    ]
    required_id = next(name for name in rule.sentences if not name.endswith("?"))
    return struct(
        lit(rule.licence).alias("licence"),
        lit(catalog.USAGE_CATEGORIES.index(rule.usage)).alias("strictness"),
        lit("".join(pattern_parts)).alias("pattern"),
        lit(f"<{required_id}>").alias("needed"),
    )
