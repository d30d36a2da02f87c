"""Tests for language identification: held-out accuracy and the effect of each signal."""

import pytest

from doortime.llm import queries
from doortime.llm.inputs import SCHEMAS, read_corpus
from doortime.llm.language import (
    identify_languages,
    filter_identified_languages,
    extract_language_signals,
    train_language_model,
)
from doortime.llm.trigram_model import TrigramModel
from doortime.sources.tables import dataframe_from_rows
from tests.llm.support import LANGUAGES, documents, prose, with_conflicting_columns

LANGUAGE_SIGNALS_SCHEMA = "name string, text string, declared string, host string"
# This word is equally frequent in every language of the test model.
SHARED_WORD = "xyxy"


@pytest.fixture(scope="module")
def model(spark) -> TrigramModel:
    shared_text = f" {SHARED_WORD}" * 100
    rows = [
        (0, prose(0, 4000, code)[:20_000] + shared_text, f"{code.upper()}-XX")
        for code in LANGUAGES
    ]
    return train_language_model(
        documents(
            spark, [*rows, (1, None, "it"), (2, "abc", None), (3, "abc", "not a tag")]
        )
    )


def test_identifies_held_out_documents_from_text_only(spark, data_root):
    docs_df = read_corpus(spark, f"{data_root}/sf0.01", "documents")
    held_out_df = docs_df.filter("crc32(binary(text)) % 2 = 1").selectExpr(
        "text", "lang", "string(NULL) declared", "'' host"
    )
    result_df = identify_languages(
        held_out_df,
        train_language_model(docs_df.filter("crc32(binary(text)) % 2 = 0")),
        keep=["lang"],
    )
    assert (
        result_df.selectExpr("avg(int(accepted AND language = lang))").first()[0] > 0.98
    )


def test_page_language_matches_url_path(spark, data_root):
    pages_df = read_corpus(spark, f"{data_root}/sf0.001", "pages").selectExpr(
        "page_id", "split_part(url, '/', 4) AS code"
    )
    result_df = queries.languages(spark, f"{data_root}/sf0.001").join(
        pages_df, "page_id", "right"
    )
    assert result_df.selectExpr("avg(int(language <=> code))").first()[0] > 0.95


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, model
):
    # All hosts are fictitious.
    hosts_by_language = {
        "de": "a.berlin.test",
        "fr": "a.paris.test",
        "en": "a.leeds.test",
    }
    rows = [
        ("known", prose(seed, 40, code), code, host)
        for code, host in hosts_by_language.items()
        for seed in range(60)
    ]
    rows += [
        ("host", SHARED_WORD, None, "A.berlin.test"),
        ("domain", SHARED_WORD, None, "b.paris.test"),
        ("suffix", SHARED_WORD, None, "made-up.de"),
        ("declared", SHARED_WORD, "fr_CA", "one.test"),
        ("nothing", SHARED_WORD, None, "two.test"),
        ("clear", prose(1, 40, "en"), "de", "a.berlin.test"),
    ]
    results = {
        row.name: row
        for row in identify_languages(
            dataframe_from_rows(spark, rows, LANGUAGE_SIGNALS_SCHEMA), model
        ).collect()
    }
    expected = {
        "host": "de",
        "domain": "fr",
        "suffix": "de",
        "declared": "fr",
        "clear": "en",
    }
    assert {name: results[name].language for name in expected} == expected
    assert (
        results["host"].confidence
        > results["domain"].confidence
        > results["nothing"].confidence
    )
    assert results["declared"].accepted and not results["nothing"].accepted


def test_ignores_declared_language_when_mostly_wrong(spark, model):
    rows = [
        ("known", prose(seed, 40, code), "fr", None)
        for code in LANGUAGES
        for seed in range(100)
    ]
    result_df = identify_languages(
        dataframe_from_rows(
            spark,
            [*rows, ("doubtful", SHARED_WORD, "fr", None)],
            LANGUAGE_SIGNALS_SCHEMA,
        ),
        model,
    )
    assert result_df.filter("name = 'doubtful'").first().confidence < 0.5


def test_filter_drops_or_relabels_edge_cases_and_preserves_columns(spark, model):
    rejected_texts = [
        None,
        "",
        "12345 !!! 67",
        "日本語の文章です" * 5,
        "qkj zxq jjq kkz " * 9,
    ]
    mislabelled_row = (1, prose(2, 60, "de"), "en")
    valid_rows = [
        (None, prose(1, 60_000)),
        mislabelled_row,
        mislabelled_row,
        (2, prose(3, 60, "fr").upper()),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*valid_rows, *((9, text, "en", "x") for text in rejected_texts)]
        )
    )
    result_df = filter_identified_languages(docs_df, model)
    assert (
        model.languages == ("de", "en", "fr") and result_df.columns == docs_df.columns
    )
    expected = [
        (None, "en", "mine"),
        (1, "de", "mine"),
        (1, "de", "mine"),
        (2, "fr", "mine"),
    ]
    assert (
        result_df.orderBy("doc_id").select("doc_id", "lang", "language").collect()
        == expected
    )
    assert filter_identified_languages(docs_df, model, wanted=["fr"]).select(
        "doc_id"
    ).collect() == [(2,)]


def test_extracts_signals_from_malformed_pages(spark):
    # The pages and their URLs are fictitious.
    pages = [
        (
            0,
            "https://u:p@Www.Made-Up.test:80/a?b",
            "<HTML xml:lang='de-AT'><script>a<b</script><p>x&amp;y<!-- z -->",
        ),
        (
            1,
            "not an address",
            "<html><nav>menu</nav><p lang=fr>1 < 2<style>never closed",
        ),
        (2, None, None),
    ]
    rows = (
        extract_language_signals(
            with_conflicting_columns(
                dataframe_from_rows(spark, pages, SCHEMAS["pages"])
            )
        )
        .orderBy("page_id")
        .collect()
    )
    assert [
        (row.text and row.text.split(), row.declared, row.host) for row in rows
    ] == [
        (["x", "y"], "de-AT", "Www.Made-Up.test"),
        (["1", "<", "2"], None, None),
        (None, None, None),
    ]


def test_untrained_model_or_empty_input_identifies_nothing(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    (row,) = identify_languages(
        dataframe_from_rows(
            spark, [("a", prose(0), "en", None)], LANGUAGE_SIGNALS_SCHEMA
        ),
        untrained_model,
    ).collect()
    assert (row.language, row.accepted) == ("und", False)
    assert (
        identify_languages(
            dataframe_from_rows(spark, [], LANGUAGE_SIGNALS_SCHEMA), model
        ).collect()
        == []
    )


def test_scoring_avoids_python_udf_row_buffering_and_preserves_columns(
    spark, model, capsys
):
    input_df = dataframe_from_rows(
        spark, [("a", prose(0, 40, "fr"), None, None)], LANGUAGE_SIGNALS_SCHEMA
    )
    passthrough_exprs = (
        "map(1, array(1.5)) AS prices",
        "TIMESTAMP '2024-03-01 10:00' AS seen",
        "NULL AS nothing",
    )
    result_df = identify_languages(
        input_df.selectExpr("*", *passthrough_exprs, "parse_json('[1]') AS extra"),
        model,
    )
    result_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    actual_df = result_df.selectExpr(
        "prices", "seen", "nothing", "to_json(extra)", "language"
    )
    assert (
        actual_df.collect()
        == input_df.selectExpr(*passthrough_exprs, "'[1]'", "'fr'").collect()
    )


def test_texts_without_letters_are_undetermined_when_keeping_selected_columns(
    spark, model
):
    texts = {
        "a": prose(0, 40, "de"),
        "b": None,
        "c": "",
        "d": " 12 ! ",
        "e": prose(1, 40, "fr"),
    }
    input_df = dataframe_from_rows(
        spark,
        [(name, text, "en", "made-up.test") for name, text in texts.items()],
        LANGUAGE_SIGNALS_SCHEMA,
    )
    results = sorted(
        identify_languages(input_df.coalesce(1), model, keep=["name"]).collect()
    )
    assert (
        [row.text_language for row in results]
        == [row.language for row in results]
        == ["de", "und", "und", "und", "fr"]
    )
    assert [(row.confidence, row.accepted) for row in results[1:4]] == [(0, False)] * 3
