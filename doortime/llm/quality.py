"""Weakly supervised quality filtering in pure Spark SQL.

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy on good and bad
documents from the agreement between rules, without labels (Dawid and Skene, 1979). Documents are filtered on their
posterior probability of being good, so a single negative vote from an unreliable rule does not drop a document.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.text import string_literals
from doortime.llm.expressions import let, shingle_hashes, total, split_words
from doortime.llm.rows import pack_passthrough, unpack_passthrough, row_key
from doortime.operators.joins import join_key_aggregates, stage_with_size
from doortime.sources.scratch import stage

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that with be have "
    "der die das und ist von zu den mit nicht "
    "le la les de des et un une est que "
    "el los las y en del por con para se"
).split()


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule defined by two SQL predicates over the ``text_metrics`` columns. Abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"


RULES = (
    QualityRule(
        "symbols", good="n_symbols < 0.03 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    QualityRule(
        "exclamations",
        good="n_exclamations < 0.03 * n_words",
        bad="n_exclamations > 0.2 * n_words",
    ),
    QualityRule(
        "plain_words",
        good="n_plain_words > 0.85 * n_words",
        bad="n_plain_words < 0.65 * n_words",
    ),
    QualityRule(
        "stop_words",
        good="n_stop_words > 0.1 * n_words",
        bad="n_stop_words + 1 < 0.02 * n_words",
    ),
    QualityRule(
        "sentence_ends",
        good="n_ended_lines > 0.8 * n_lines",
        bad="n_ended_lines < 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_lines",
        good="n_dup_lines < 0.1 * n_lines",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_words",
        good="n_repeat_words < 0.2 * n_words",
        bad="n_repeat_words > 0.4 * n_words",
    ),
    QualityRule(
        "word_length",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        max_iter: int = 500,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the document count of each vote pattern.

        A weak prior assumes that rules rarely reject good text and detect half of the bad text. This prevents label
        switching and stops a corpus with no bad documents from being split into two classes.
        """
        votes = np.array(sorted(pattern_counts)).reshape(-1, n_rules)
        counts = np.array(
            [pattern_counts[pattern] for pattern in sorted(pattern_counts)], float
        )
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        has_voted = votes != ABSTAIN
        prior_weight = 10 + 0.005 * counts.sum()
        prior_share = 0.8
        prior_acc_good = 0.99
        prior_acc_bad = 0.5

        def estimate_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + prior_weight * prior) / (trials + prior_weight)

        share = prior_share
        acc_good = np.full(n_rules, prior_acc_good)
        acc_bad = np.full(n_rules, prior_acc_bad)
        for _ in range(max_iter):
            log_ratio = voted_good @ np.log(
                acc_good / (1 - acc_bad)
            ) + voted_bad @ np.log((1 - acc_good) / acc_bad)
            good_counts = counts / (1 + np.exp(-log_ratio) * (1 - share) / share)
            bad_counts = counts - good_counts
            previous_params = np.r_[share, acc_good, acc_bad]
            share = estimate_rate(good_counts.sum(), counts.sum(), prior_share)
            acc_good = estimate_rate(
                good_counts @ voted_good, good_counts @ has_voted, prior_acc_good
            )
            acc_bad = estimate_rate(
                bad_counts @ voted_bad, bad_counts @ has_voted, prior_acc_bad
            )
            if np.abs(np.r_[share, acc_good, acc_bad] - previous_params).max() < 1e-9:
                break
        return cls(float(share), tuple(acc_good.tolist()), tuple(acc_bad.tolist()))

    def probability(self, votes: str) -> str:
        """Return SQL for the posterior probability that a document is good, given its ``votes`` array."""
        terms = [f"{math.log(self.good_share / (1 - self.good_share))}D"]
        for i, (acc_good, acc_bad) in enumerate(
            zip(self.right_on_good, self.right_on_bad, strict=True)
        ):
            good_weight = math.log(acc_good / (1 - acc_bad))
            bad_weight = math.log((1 - acc_good) / acc_bad)
            terms.append(
                f"CASE {votes}[{i}] WHEN {GOOD} THEN {good_weight}D WHEN {BAD} THEN {bad_weight}D ELSE 0D END"
            )
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of ``docs`` (default: all) with the ``text_metrics`` of ``text`` and quality scores.

    ``votes`` has one entry per rule, and ``quality`` is the posterior probability of being good. ``base_failed`` flags
    texts that are too short or too repetitive. ``kept`` is true if a row passes that base check and its ``quality`` is
    at least ``min_probability``.

    Null or empty text has no words and fails the base check. Texts are never truncated. Every row, including
    duplicates, is scored and contributes to the model fit. Empty input yields an empty result. Other columns may be
    null, and are overwritten if they share a name with an output column.
    """
    metrics_df = pack_passthrough(docs, keep, text="coalesce(text, '')").selectExpr(
        "carried", f"inline(array({text_metrics()}))"
    )
    votes_df = stage(
        metrics_df.selectExpr(
            "*", f"array({', '.join(rule.vote() for rule in rules)}) AS votes"
        ),
        "votes",
    )
    # Safe to collect: there are at most 3 ** len(rules) patterns, regardless of corpus size.
    pattern_counts = {
        tuple(votes): n for votes, n in votes_df.groupBy("votes").count().collect()
    }
    scored_df = votes_df.withColumns(
        {
            "quality": F.expr(
                LabelModel.fit(pattern_counts, len(rules)).probability("votes")
            ),
            "base_failed": F.expr(
                f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
            ),
        }
    ).withColumn("kept", F.expr(f"NOT base_failed AND quality >= {min_probability}D"))
    return unpack_passthrough(scored_df, *scored_df.columns[1:])


def filter_high_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with their columns unchanged. Only keys and counts are staged."""
    keyed_df = pack_passthrough(docs, None, text="text", row_key=row_key(docs))
    scored_df = score_quality(keyed_df, rules, min_probability, keep=["row_key"])
    rejected_df = (
        scored_df.filter("NOT kept")
        .groupBy("row_key", "kept")
        .agg(F.count("*").alias("n"))
    )
    rejected_df, size_bytes = stage_with_size(rejected_df, "rejected")
    return unpack_passthrough(
        join_key_aggregates(
            keyed_df.drop("text"), rejected_df, "row_key", size_bytes
        ).filter("kept IS NULL")
    )


def text_metrics(text: str = "text") -> str:
    """Return SQL for a struct of the counts available to quality rules. ``text`` must not be null.

    Blank lines are ignored. A plain word consists of letters, with no uppercase after the first, optionally surrounded
    by ordinary prose punctuation.
    """
    plain_word = r"[\p{Ps}\p{Pi}\x22¿¡]?+\p{L}[\p{Ll}\p{Lo}\p{M}\x27’-]*+[\p{Pe}\p{Pf}\x22]?+[.,;:?!]?+"
    sentence_end = r"^.*[.?!。][\p{Pe}\p{Pf}\x22]?+\s*+\z"
    metrics = {
        "n_words": "size(_words)",
        "word_chars": f"length({text}) - {_count_occurrences(text, string.whitespace)}",
        "n_symbols": _count_occurrences(text, "#*$%&|<>"),
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words"),
        "n_lines": "size(_lines)",
        "n_ended_lines": f"size(filter(_lines, _line -> _line RLIKE r'{sentence_end}'))",
        "n_plain_words": rf"size(_words) - regexp_count(concat(' ', {text}, ' '), r'\s(?!{plain_word}\s)\S')",
        "n_stop_words": f"size(filter(_words, _word -> _word IN ({string_literals(STOP_WORDS)})))",
        "n_exclamations": _count_occurrences(text, "!"),
    }
    fields = ", ".join(
        f"CAST({sql} AS BIGINT) AS {name}" for name, sql in metrics.items()
    )
    lines = rf"filter(split({text}, '\n'), _line -> _line RLIKE r'\S')"
    return let("_words", split_words(text), let("_lines", lines, f"struct({fields})"))


def _count_occurrences(text: str, ascii_characters: str) -> str:
    stripped = reduce(
        lambda acc, character: f"replace({acc}, chr({ord(character)}))",
        ascii_characters,
        text,
    )
    return f"(octet_length({text}) - octet_length({stripped}))"


def _count_repeated_words(word_array: str) -> str:
    """Return SQL that counts the words covered by a shingle that occurs more than once.

    Sorting makes duplicate shingles adjacent. Integers sort much faster than structs, so each shingle is first packed
    into one integer (half of its hash and its start index). Only candidates that tie are compared on the full hash.
    """

    def find_duplicates(array: str, equality_template: str) -> str:
        checks = (
            equality_template.format(a="_item", b=f"get(_sorted, _i {offset})")
            for offset in ("- 1", "+ 1")
        )
        return let(
            "_sorted",
            f"sort_array({array})",
            f"filter(_sorted, (_item, _i) -> {' OR '.join(checks)})",
        )

    candidates = find_duplicates(
        "transform(_hashes, (_hash, _i) -> shiftleft(_hash, 32) | _i)",
        "shiftright({a} ^ {b}, 32) = 0",
    )
    start = f"int(_packed & {2**32 - 1})"
    shingles = f"transform({candidates}, _packed -> struct(_hashes[{start}] AS hash, {start} AS start))"
    starts = f"sort_array({find_duplicates(shingles, '{a}.hash = {b}.hash')}.start)"
    n_covered = total(
        f"transform(_starts, (_first, _i) -> least({REPEAT_WINDOW}, _first - get(_starts, _i - 1)))"
    )
    return let(
        "_hashes",
        shingle_hashes(word_array, REPEAT_WINDOW),
        let("_starts", starts, n_covered),
    )
