"""Bayesian language identification from a document's text, declared language and host.

The posterior for each language is proportional to the product of four factors: the likelihoods of the text, the
declared language and the top-level domain (TLD), and a per-host prior. The prior is estimated from the host's other
documents, with hierarchical smoothing toward its domain, its TLD and the whole corpus. The text likelihood dominates
for long documents, while short ones depend more on the other signals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.text import string_literals
from doortime.llm.expressions import let, total
from doortime.llm.rows import pack_passthrough, unpack_passthrough
from doortime.llm.trigram_model import UNDETERMINED, TrigramModel
from doortime.operators.joins import join_key_aggregates, stage_with_size
from doortime.sources.scratch import stage

# Country-code TLDs by language, for countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
# Likelihood ratio of a country's TLD for pages in its dominant language versus other pages.
SUFFIX_ODDS = 8


def train_language_model(docs: DataFrame) -> TrigramModel:
    """Train a trigram model on the ``text`` of rows with a valid ``lang`` tag; 'de-AT' is normalised to 'de'."""
    return TrigramModel.fit(
        docs.selectExpr("text", f"{_language_code('lang')} AS language")
    )


def extract_language_signals(
    pages: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Extract visible ``text``, ``declared`` language and ``host`` from ``html`` and ``url``; null if absent."""
    markup_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    lang_attr_pattern = r"(?i)<html\b[^<>]*?[\s:]lang\s*=\s*[\x22\x27]?([\w-]+)"
    signals = pack_passthrough(
        pages,
        keep,
        text=f"regexp_replace(html, r'{markup_pattern}', ' ')",
        declared=f"nullif(regexp_extract(html, r'{lang_attr_pattern}', 1), '')",
        host=r"nullif(regexp_extract(url, r'^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)', 1), '')",
    )
    return unpack_passthrough(signals, "text", "declared", "host")


def identify_languages(
    signals: DataFrame,
    model: TrigramModel,
    min_confidence: float = 0.8,
    smoothing: float = 10,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each row's language from its ``text``, ``declared`` and ``host`` columns.

    Returns the ``keep`` columns (all by default) and the prediction. ``language`` is the model's most probable
    language, or 'und' if none fits. ``confidence`` is its posterior probability, ``text_language`` is the text-only
    prediction, and ``accepted`` is true if a known language reaches ``min_confidence``. Each level of the prior is
    smoothed toward its parent with a pseudocount of ``smoothing`` documents. The reliability of declared languages is
    estimated from the input.

    Text that is null or has no letters is 'und' with confidence 0. A null declared language is ignored, and rows
    without a host are grouped as one host. Text is never truncated. Ties resolve to 'und', then to the first language
    code. Duplicate rows are counted separately. Empty input gives an empty result. Input columns with the same name as
    an output column are overwritten.
    """
    languages = f"array({string_literals([UNDETERMINED, *model.languages])})"
    packed = pack_passthrough(
        signals,
        keep,
        text="text",
        declared=_language_code("declared"),
        host="lower(coalesce(host, ''))",
    )

    def with_text_probs(scored: DataFrame) -> DataFrame:
        return scored.selectExpr(
            "*",
            f"coalesce({_softmax('scores')}, transform({languages}, _code -> 0D)) AS by_text",
            f"IF(array_contains({languages}, declared) OR declared IS NULL, declared, '{UNDETERMINED}') AS claimed",
        )

    # Scores are used twice. Materialise them when only a few columns are kept; for full rows, recomputing is cheaper.
    if keep is None:
        scored, prior_input = (
            with_text_probs(model.with_scores(df))
            for df in (packed, packed.drop("carried"))
        )
    else:
        scored = prior_input = with_text_probs(
            stage(model.with_scores(packed), "language-scores")
        )
    host_stats, size_bytes, corpus_counts, reliability = _count_by_host(
        prior_input, languages, len(model.languages) + 1
    )

    prior = f"transform({languages}, _code -> 1D / size({languages}))"
    for counts in (corpus_counts, "suffix_counts", "domain_counts", "host_counts"):
        leave_one_out = (
            f"zip_with({counts}, by_text, (_all, _own) -> greatest(_all - _own, 0D))"
        )
        prior = _normalise(
            f"zip_with({leave_one_out}, {prior}, (_seen, _parent) -> _seen + {smoothing} * _parent)"
        )
    declared_odds = reliability / (1 - reliability) * max(len(model.languages), 1)
    tld_map_args = [
        arg
        for code, tlds in COUNTRY_SUFFIXES.items()
        for tld in tlds.split()
        for arg in (tld, code)
    ]
    odds = f"IF(_code = claimed, {declared_odds}D, 1) * IF(_code = map({string_literals(tld_map_args)})[suffix], {SUFFIX_ODDS}, 1)"
    context_scores = (
        f"zip_with({languages}, {prior}, (_code, _prior) -> ln(_prior * {odds}))"
    )
    posterior = _softmax(
        f"zip_with(scores, {context_scores}, (_text, _context) -> _text + _context)"
    )

    def argmax_language(scores: str) -> str:
        best = f"{languages}[int(array_position({scores}, array_max({scores}))) - 1]"
        return f"IF({scores} IS NULL, '{UNDETERMINED}', {best})"

    prediction = f"struct({argmax_language('_posterior')} AS language, coalesce(array_max(_posterior), 0D) AS confidence)"
    classified = join_key_aggregates(scored, host_stats, "host", size_bytes).selectExpr(
        "carried",
        f"{argmax_language('scores')} AS text_language",
        f"inline(array({let('_posterior', posterior, prediction)}))",
    )
    is_accepted = F.expr(
        f"language != '{UNDETERMINED}' AND confidence >= {min_confidence}D"
    )
    return unpack_passthrough(
        classified.withColumn("accepted", is_accepted),
        "language",
        "confidence",
        "text_language",
        "accepted",
    )


def filter_identified_languages(
    docs: DataFrame, model: TrigramModel, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Keep documents that ``identify_languages`` accepts as one of the ``wanted`` languages (any by default).

    Uses ``lang`` as the declared language and ``source`` as the host. ``lang`` is overwritten with the predicted
    language; other columns are unchanged.
    """
    signals = pack_passthrough(docs, None, text="text", declared="lang", host="source")
    accepted = identify_languages(signals, model).filter("accepted")
    if wanted is not None:
        accepted = accepted.filter(F.col("language").isin(list(wanted)))
    return unpack_passthrough(
        accepted.withColumn(
            "carried", F.col("carried").withField("lang", F.col("language"))
        )
    )


def _count_by_host(
    scored: DataFrame, languages: str, n_languages: int
) -> tuple[DataFrame, int, str, float]:
    """Aggregate expected document counts per language at the host, domain, TLD and corpus levels.

    Returns a per-host table of host, domain and TLD counts, its size in bytes, the corpus counts as a SQL array, and
    the smoothed rate at which declared languages agree with the text.
    """

    def elementwise_sum(column: str) -> str:
        return f"array({', '.join(f'coalesce(sum({column}[{index}]), 0D)' for index in range(n_languages))})"

    hosts = scored.groupBy("host").agg(
        F.expr("count(*) AS n"),
        F.expr(f"{elementwise_sum('by_text')} AS host_counts"),
        F.expr("count_if(claimed IS NOT NULL AND scores IS NOT NULL) AS n_declared"),
        F.expr(
            f"sum(by_text[int(array_position({languages}, claimed)) - 1]) AS n_borne_out"
        ),
    )
    hosts = hosts.selectExpr(
        "*",
        r"regexp_extract(host, r'\.([a-z][a-z0-9-]*)\z', 1) AS suffix",
        r"substring_index(host, '.', IF(host RLIKE r'\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}\z', -3, -2)) AS domain",
    )
    hosts = stage(hosts, "hosts")
    reliability = (
        "(coalesce(sum(n_borne_out), 0) + 8) / (coalesce(sum(n_declared), 0) + 10)"
    )
    corpus_counts, reliability = hosts.selectExpr(
        elementwise_sum("host_counts"), reliability
    ).first()

    host_stats = hosts.selectExpr(
        "host", "domain", "suffix", "host_counts", "n AS n_texts"
    )
    for level in ("domain", "suffix"):
        counts = hosts.groupBy(level).agg(
            F.expr("count(*) AS n"),
            F.expr(f"{elementwise_sum('host_counts')} AS {level}_counts"),
        )
        counts, size_bytes = stage_with_size(counts, level)
        host_stats = join_key_aggregates(host_stats, counts, level, size_bytes)
    host_stats, size_bytes = stage_with_size(
        host_stats.drop("domain").withColumnRenamed("n_texts", "n"), "host-priors"
    )
    return (
        host_stats,
        size_bytes,
        f"array({', '.join(f'{count}D' for count in corpus_counts)})",
        reliability,
    )


def _language_code(tag: str) -> str:
    """Build SQL that extracts a language tag's two- or three-letter primary subtag, or null if there is none."""
    return rf"nullif(regexp_extract(lower({tag}), r'^\s*([a-z]{{2,3}})(?:[-_]|\s*\z)', 1), '')"


def _normalise(weights: str) -> str:
    return let(
        "_weights",
        weights,
        let(
            "_whole", total("_weights", "0D"), "transform(_weights, _w -> _w / _whole)"
        ),
    )


def _softmax(logits: str) -> str:
    return _normalise(
        let(
            "_logs",
            logits,
            let("_top", "array_max(_logs)", "transform(_logs, _l -> exp(_l - _top))"),
        )
    )
