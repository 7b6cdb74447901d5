"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import math
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardshelf import llm
from cardshelf.llm import queries, queries_sql
from cardshelf.llm.__main__ import main
from cardshelf.llm.tokenization import default_tokenizer_path
from cardshelf.workspace import store
from tests.llm.conftest import SCHEMAS
from tests.llm.samples import EDGE_CASE_TEXTS, replace_words, generate_text
from tests.llm.test_language_models import tokens_of
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.samples import collect_sorted_rows
from tests.test_lost_tasks import fail_first_task_attempt

TABLE_BY_QUERY = dict.fromkeys(queries.QUERIES, "documents")
TABLE_BY_QUERY |= {
    queries.embedding_duplicates: "embeddings",
    queries.url_verdicts: "pages",
}
# Every name that could collide with an operator's internal columns.
CLASHING_NAMES = tuple(
    {
        name
        for file in Path(llm.__file__).parent.glob("*.py")
        for name in re.findall(r'"([a-z_]+)"', file.read_text())
    }
)


@pytest.fixture(scope="module")
def odd_dir(write_corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100, 1),
        replace_words(generate_text(100, 1), 0),
        *(f"{generate_text(50, seed)}\nfooter" for seed in range(12)),
    ]
    docs = [
        {"doc_id": i, "text": text, "lang": "en" if i % 3 else None}
        for i, text in enumerate(texts)
    ]
    vectors = [{"vec_id": i, "embedding": [1.0, i / 10], "label": 1} for i in range(9)]
    urls = ["x://a.com/", "x://a.net/es/", "x://org/", ""]
    pages = [{"page_id": i, "url": url} for i, url in enumerate(urls)]

    def add_edge_case_rows(rows):
        id_column = next(iter(rows[0]))
        return [
            *rows,
            rows[-1],
            rows[-2] | {id_column: None},
            rows[-3] | {id_column: 0},
            {},
        ]

    items = [{"item_id": i, "text": generate_text(12, i)} for i in range(5, 8)]
    tables = {
        "documents": docs,
        "benchmark": items,
        "embeddings": vectors,
        "pages": pages,
    }
    return write_corpus(
        (*CLASHING_NAMES, "a.b"),
        **{name: add_edge_case_rows(rows) for name, rows in tables.items()},
    )


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.001")


def assert_matches_reference_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        for name, columns in SCHEMAS.items():
            connection.read_parquet(f"{data_dir}/{name}.parquet").select(
                *columns
            ).create_view(name)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.line_dedup, queries.embedding_duplicates],
)
def test_query_matches_reference_sql(spark, data_root, query):
    assert_matches_reference_sql(spark, query, f"{data_root}/sf0.01")


@pytest.mark.parametrize("query", [queries.benchmark_contamination, queries.line_dedup])
def test_query_matches_reference_sql_on_edge_case_rows(spark, odd_dir, query):
    assert_matches_reference_sql(spark, query, odd_dir)


def test_line_counts_once_per_distinct_id_and_text(spark, write_corpus):
    distinct_docs = [
        {"doc_id": [None, 1][i % 2], "text": f"page {i}\nfooter"} for i in range(10)
    ]
    data_dir = write_corpus(
        documents=distinct_docs + [{"doc_id": 2, "text": "delivered ten times"}] * 10
    )
    assert_matches_reference_sql(spark, queries.line_dedup, data_dir)
    dropped_counts = {
        (row.doc_id, row.n_dropped)
        for row in queries.line_dedup(spark, data_dir).collect()
    }
    assert dropped_counts == {(None, 1), (1, 1), (2, 0)}


def test_base_scores_match_reference_on_sample_documents(spark, sample_dir):
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    docs = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 7 == 2, tokens_of(text))
        for doc_id, text in texts
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, sample_dir).drop("bits_per_byte")
    )
    for (*exact_fields, base_score, score), (doc_id, held_out, tokens) in zip(
        actual, docs, strict=True
    ):
        assert exact_fields == [
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        ]
        expected = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert base_score == pytest.approx(expected, rel=1e-9)
        assert -math.inf < score < 0


def test_url_verdicts_use_longest_matching_rule(spark, sample_dir):
    urls = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "pages").select("page_id", "url")
        )
    )
    classified_pages = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(page.page_id for page in classified_pages) == sorted(urls)
    for page in classified_pages:
        host_and_path = (
            (urls[page.page_id] or "")
            .partition("://")[2]
            .partition("?")[0]
            .partition("#")[0]
        )
        host, slash, rest = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        domains = {
            host.split(".", n_labels)[-1] for n_labels in range(host.count(".") + 1)
        }
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if rule.host in domains and path.startswith(rule.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda rule: len(str(rule)), default=None
        )
        model_verdict = "block" if page.block_probability > 0.5 else "allow"
        assert (page.host, page.path) == (host, path)
        assert (page.rule, page.verdict) == (
            (str(longest_rule), longest_rule.verdict)
            if longest_rule
            else (None, model_verdict)
        )


def test_substring_dedup_matches_reference_on_sample_documents(spark, sample_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
        ),
        strict=True,
    )
    expected = zip(ids, reference_suffix_dedup(texts, 200), strict=True)
    assert collect_sorted_rows(queries.substring_dedup(spark, sample_dir)) == [
        (doc_id, *counts, hashlib.sha256(remainder).hexdigest())
        for doc_id, (*counts, remainder) in expected
    ]


def test_piece_checksums_match_token_ids_on_sample_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    for piece in queries.packed_documents(spark, sample_dir).collect():
        ids = [*tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids, 0][
            piece.start :
        ][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in ids)
        )


def test_identifies_language_of_held_out_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = queries.read_table(spark, data_dir, "documents")
    predictions_df = queries.document_languages(spark, data_dir).join(docs, "doc_id")
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.document_languages, 5, 0), (queries.language_model_scores, 7, 2)],
)
def test_held_out_documents_do_not_leak_into_training(
    spark, write_corpus, query, folds, fold
):
    docs = [
        {"doc_id": i, "text": generate_text(50, i), "lang": "en"} for i in range(20)
    ]
    held_out_id = next(
        i for i in range(20, 99) if zlib.crc32(b"%d" % i) % folds == fold
    )
    held_out_doc = {"doc_id": held_out_id, "text": docs[0]["text"] * 9, "lang": "xx"}
    baseline, with_held_out = (
        collect_sorted_rows(query(spark, write_corpus(documents=rows)))
        for rows in (docs, [*docs, held_out_doc])
    )
    assert [pytest.approx(row) for row in baseline] == with_held_out[:-1]


@pytest.mark.parametrize("query", [*TABLE_BY_QUERY, corpus_pipeline.run])
def test_empty_tables_give_no_rows(spark, write_corpus, query):
    assert query(spark, write_corpus()).collect() == []


@pytest.mark.parametrize("query", TABLE_BY_QUERY)
def test_one_result_per_row_despite_edge_cases_column_collisions_and_task_failures(
    spark, odd_dir, monkeypatch, query
):
    input_df = queries.read_table(spark, odd_dir, TABLE_BY_QUERY[query])
    read_table = queries.read_table
    baseline = collect_sorted_rows(query(spark, odd_dir))
    assert [row[:1] for row in baseline] == collect_sorted_rows(
        input_df.select(input_df.columns[0])
    )

    def read_schema_columns_with_task_failure(spark, data_dir, name):
        return fail_first_task_attempt(
            read_table(spark, data_dir, name).select(*SCHEMAS[name])
        )

    monkeypatch.setattr(queries, "read_table", read_schema_columns_with_task_failure)
    assert collect_sorted_rows(query(spark, odd_dir)) == [
        pytest.approx(row) for row in baseline
    ]


def test_cli_writes_all_result_rows(spark, sample_dir, tmp_path):
    main(["chunk_dedup", "--data-dir", sample_dir, "--output", f"{tmp_path}/result"])
    docs = queries.read_table(spark, sample_dir, "documents")
    assert spark.read.parquet(f"{tmp_path}/result").count() == docs.count()


def test_stages_preserve_all_columns_of_edge_case_documents(spark, odd_dir):
    docs = queries.read_table(spark, odd_dir, "documents")
    extra_columns = [name for name in docs.columns if name not in SCHEMAS["documents"]]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, store(stage(spark, docs, odd_dir))
        assert docs.dtypes == input_df.dtypes
        assert {
            tuple(row[name] for name in extra_columns) for row in docs.collect()
        } == {tuple(extra_columns)}
    assert corpus_pipeline.pack(spark, docs, odd_dir).count() == docs.count()


def test_each_stage_removes_only_targeted_content(spark, write_corpus):
    clean_texts = [generate_text(80, seed) for seed in range(12)]
    benchmark_text = generate_text(15, 99)
    texts = [f"{text}\nAll rights reserved" for text in clean_texts]
    texts += [
        "12345 ###",
        "日本語のテキスト",
        clean_texts[0],
        replace_words(clean_texts[1], 40),
        f"{generate_text(60, 50)} {benchmark_text}",
    ]
    rows = [
        {"doc_id": i, "text": text, "lang": "en" if i < 12 else None}
        for i, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        documents=rows, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )

    docs, remaining_ids_by_stage = queries.read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        remaining_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.select("doc_id").filter(F.col("doc_id") >= 12)
                )
            ]
        )
    assert remaining_ids_by_stage == [[14, 15, 16], [14, 15, 16], [16], []]
    assert collect_sorted_rows(docs.select("doc_id", "text", "n_chars")) == [
        (i, text, len(text)) for i, text in enumerate(clean_texts)
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(corpus_pipeline.pack(spark, docs, data_dir))
