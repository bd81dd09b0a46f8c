import pytest

from clickmill.cli import main
from clickmill.llm import saved_models
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.jobs import JOBS
from clickmill.llm.language_model import fit_language_model, score_documents
from clickmill.llm.lattice import Pieces
from clickmill.llm.quality import QualitySettings, fit_quality, with_quality
from clickmill.llm.queries import PIECE_VOCABULARY
from clickmill.llm.toxicity import ToxicitySettings, fit_toxicity, with_toxicity
from clickmill.llm.url_filter import UrlModel
from clickmill.llm.vocabularies import resolve_vocabulary_path
from clickmill.sources.tables import create_local_dataframe, table_path
from clickmill.storage.versions import read_published_table
from tests.llm.support import documents, generate_text
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a labelled corpus with synthetic toxic and low-quality text and return its directory."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        f"{generate_text(i, 30) if i % 3 else '#1 $$'} {'grotwig' * (i % 2)}"
        for i in range(90)
    ]
    documents(spark, [*texts, "", None]).write.parquet(
        table_path(data_dir, "documents")
    )
    labels = [(i, int(i % 3 > 0), i % 2) for i in range(90)]
    create_local_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        table_path(data_dir, "labels")
    )
    return data_dir


def test_saved_classifiers_match_in_memory_scores(spark, corpus, tmp_path):
    toxicity_path, quality_path, output_path = (
        str(tmp_path / name) for name in ("toxicity", "quality", "out")
    )
    main(
        ["train-toxicity", corpus, toxicity_path, "--settings", '{"shortest": 4}'], JOBS
    )
    main(
        ["train-quality", corpus, quality_path, "--settings", '{"evaluations": 5}'],
        JOBS,
    )
    main(
        [
            "apply-classifiers",
            table_path(corpus, "documents"),
            toxicity_path,
            quality_path,
            output_path,
        ],
        JOBS,
    )

    docs_df, labels_df = (
        read_corpus_table(spark, corpus, name) for name in ("documents", "labels")
    )
    expected_df = with_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df, ToxicitySettings(shortest=4))
    )
    expected_df = with_quality(
        expected_df, fit_quality(docs_df, labels_df, QualitySettings(evaluations=5))
    )
    scored_df = read_published_table(spark, output_path, "documents").select(
        "doc_id", "toxicity", "quality"
    )
    assert_rows(scored_df, expected_df.select(*scored_df.columns).collect())
    assert scored_df.where("toxicity >= 0.5").count() == 45


def test_saved_language_model_scores_unseen_documents(spark, corpus, tmp_path):
    model_path, input_path, output_path = (
        str(tmp_path / name) for name in ("model", "source", "target")
    )
    vocabulary_path = resolve_vocabulary_path(PIECE_VOCABULARY)
    unseen_df = documents(spark, [generate_text("later", 40), "grotwig", None])
    unseen_df.write.parquet(input_path)
    main(
        [
            "train-language-model",
            table_path(corpus, "documents"),
            vocabulary_path,
            model_path,
        ],
        JOBS,
    )
    main(["apply-language-model", input_path, model_path, output_path], JOBS)

    docs_df = read_corpus_table(spark, corpus, "documents")
    expected_df = score_documents(
        unseen_df, fit_language_model(docs_df, Pieces.load(vocabulary_path))
    )
    assert_rows(
        read_published_table(spark, output_path, "scores"), expected_df.collect()
    )


def test_saved_url_model_classifies_urls_not_matched_by_block_list(spark, tmp_path):
    dir_names = ("labelled", "model", "pages", "rules", "target")
    labelled_path, model_path, pages_path, rules_path, output_path = (
        str(tmp_path / name) for name in dir_names
    )
    # All URLs are synthetic.
    labelled_urls = [
        (f"http://x{i * 7919}.invalid/?a={i}&b=1", True) for i in range(40)
    ]
    labelled_urls += [(f"https://news.example/story-{i}", False) for i in range(40)]
    create_local_dataframe(
        spark, labelled_urls, "url string, blocked boolean"
    ).write.parquet(labelled_path)
    expected = [
        ("http://x424242.invalid/?a=77&b=1", "block"),
        ("https://news.example/story-77", "allow"),
        ("https://news.example/ads", "block"),
    ]
    create_local_dataframe(
        spark, [(url,) for url, _ in expected], "url string"
    ).write.parquet(pages_path)
    rule = ("block", "news.example", "/ads")
    create_local_dataframe(
        spark, [rule], "verdict string, host string, path string"
    ).write.parquet(rules_path)

    main(
        ["train-url-model", labelled_path, model_path, "--settings", '{"trees": 2}'],
        JOBS,
    )
    main(
        [
            "apply-block-list",
            pages_path,
            rules_path,
            output_path,
            "--model",
            model_path,
        ],
        JOBS,
    )
    assert_rows(
        read_published_table(spark, output_path, "pages").select("url", "verdict"),
        expected,
    )
    assert saved_models.load_url_model(spark, model_path).suffixes["1:invalid"] == (
        0.9,
        40,
    )


def test_loads_latest_version_unless_one_is_specified(spark, tmp_path):
    models = [UrlModel(None, 0.0, {}), UrlModel(None, 1.0, {})]
    first_version_path, _ = (
        saved_models.save_url_model(spark, model, str(tmp_path)) for model in models
    )
    assert [
        saved_models.load_url_model(spark, path)
        for path in (first_version_path, str(tmp_path))
    ] == models
    with pytest.raises(FileNotFoundError, match="no quality model"):
        saved_models.load_quality(spark, str(tmp_path))


def test_classifier_without_features_round_trips(spark, tmp_path):
    docs_df = documents(spark, ["some text"])
    prior_model = fit_toxicity(
        docs_df, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    version_path = saved_models.save_toxicity(spark, prior_model, str(tmp_path))
    scored_df = with_toxicity(docs_df, saved_models.load_toxicity(spark, version_path))
    assert scored_df.first().toxicity == pytest.approx(1 / 3)
