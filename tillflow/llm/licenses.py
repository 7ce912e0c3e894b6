"""Rule-based licence detection using built-in Spark functions, with no shuffle.

Each text is tokenised into words. A single set intersection prefilters the rules by keyword, so
only candidate regular expressions run. When detections overlap, the higher priority wins; at equal
priority, a detection contained in another is suppressed.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tillflow.llm.corpus import with_fields
from tillflow.llm.license_rules import RULES, Rule

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = (
    "struct<rule: int, label: string, priority: int, confidence: double, regex: string>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full text and add ``n_words``, ``detections``, ``labels`` and ``score`` columns.

    A word is a run of letters, digits and non-ASCII characters, and matching is case-insensitive.
    Each detection holds its zero-based ``first_word`` and ``last_word``, its ``rule`` index, that
    rule's ``label``, ``priority`` and ``confidence``, and a ``suppressed`` flag. If two detections
    have the same span and priority, the earlier rule wins. ``labels`` (sorted) and ``score`` (the
    maximum confidence) cover only unsuppressed detections.

    Null and empty texts have no words, no labels and a score of 0. Rows are scanned independently,
    so duplicate rows and null ids need no special handling.
    """
    by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        by_keyword[rule.keyword].append(
            rule._asdict() | {"rule": index, "regex": _build_regex(rule)}
        )
    rule_map = from_json(
        lit(json.dumps(by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )

    def scan_words(words: Column) -> Column:
        keywords = array_intersect(words, map_keys(rule_map))
        candidate_rules = flatten(
            transform(keywords, lambda keyword: rule_map[keyword])
        )
        detections = _let(
            _let(candidate_rules, lambda x: _match_rules(words, x)), _suppress_overlaps
        )
        return _let(detections, lambda x: _summarise_detections(words, x))

    lower_text = lower(coalesce("text", lit("")))
    return with_fields(
        docs, _let(regexp_extract_all(lower_text, lit(_WORD), 0), scan_words)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it repeatedly."""
    return transform(array(value), body)[0]


def _build_regex(rule: Rule) -> str:
    """Build a regex that matches the rule on whole words tagged with their index, as in ``mit:7``."""
    return " (?:" + rule.pattern.replace(" ", r"(?::\d+ )") + r"):\d+(?= )"


def _match_rules(words: Column, rules: Column) -> Column:
    """Return all rule matches sorted by position, parsed from the indices in the matched text."""
    tagged_words = transform(words, lambda word, i: concat(lit(" "), word, lit(":"), i))
    text = when(size(rules) > 0, concat(array_join(tagged_words, ""), lit(" ")))

    def find_matches(text: Column, rule: Column) -> Column:
        return transform(
            regexp_extract_all(text, rule["regex"], 0),
            lambda match: struct(
                regexp_extract(match, r":(\d+)", 1).cast("long").alias("first_word"),
                substring_index(match, ":", -1).cast("long").alias("last_word"),
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
            ),
        )

    matches = _let(
        text, lambda text: transform(rules, lambda rule: find_matches(text, rule))
    )
    return sort_array(flatten(matches))


def _suppress_overlaps(detections: Column) -> Column:
    """Flag suppressed detections, comparing only within overlapping clusters to limit the cost."""

    def find_clusters(ends: Column) -> Column:
        # A cluster starts at index n if n detections end before that detection starts.
        starts = transform(
            detections["first_word"],
            lambda first, n: when((n == 0) | (get(ends, n - 1) < first), n),
        )
        return _let(array_compact(starts), split_into_clusters)

    def split_into_clusters(starts: Column) -> Column:
        def slice_cluster(start: Column, n: Column) -> Column:
            end = coalesce(get(starts, n + 1), size(detections))
            return F.slice(detections, start + 1, end - start)

        return transform(starts, slice_cluster)

    def flag_suppressed(cluster: Column) -> Column:
        def is_suppressed(detection: Column) -> Column:
            return exists(cluster, lambda other: _takes_precedence(other, detection))

        return transform(cluster, lambda x: x.withField("suppressed", is_suppressed(x)))

    return flatten(
        transform(
            _let(sort_array(detections["last_word"]), find_clusters), flag_suppressed
        )
    )


def _takes_precedence(other: Column, current: Column) -> Column:
    first, last = "first_word", "last_word"
    overlaps = (other[first] <= current[last]) & (current[first] <= other[last])
    contains = (other[first] <= current[first]) & (current[last] <= other[last])
    is_longer = other[last] - other[first] > current[last] - current[first]
    wins_tie = contains & (is_longer | (other["rule"] < current["rule"]))
    is_higher = other["priority"] > current["priority"]
    is_tied = other["priority"] == current["priority"]
    return overlaps & is_higher | is_tied & wins_tie


def _summarise_detections(words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda x: ~x["suppressed"])
    return struct(
        size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
        coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias("score"),
    )
