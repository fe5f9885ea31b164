"""Tests for the Kneser-Ney language model against a recursive, dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from panelcast.llm import jobs, jobs_sql
from panelcast.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
    fit_kneser_ney,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_test_data_dir


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.occurrences = Counter(ngram[-1] for ngram in ngram_counts.elements())
        adjusted_counts, self.discounts = ngram_counts, {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(adjusted_counts.values())
            self.discounts[length] = [
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in (1, 2, 3, 4))
                ),
            ]
            lower_order_counts = Counter()
            continuation_counts = Counter()
            for ngram, count in adjusted_counts.items():
                self.successors[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += ngram_counts[ngram]
                continuation_counts[ngram[1:]] += (
                    ngram_counts[ngram] if ngram[1:2] == ("begin",) else 1
                )
            ngram_counts, adjusted_counts = lower_order_counts, continuation_counts
        self.totals = {
            context: counts.total() for context, counts in self.successors.items()
        }
        self.freed = {
            c: sum(self.discount(c, n) for n in counts.values())
            for c, counts in self.successors.items()
        }

    def grams(self, text):
        tokens = [
            *["begin"] * (self.order - 1),
            *(text or "").encode().lower().split(),
            "end",
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.occurrences) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count = self.successors[context][token]
        return (
            count
            - self.discount(context, count)
            + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(150)
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_implementation(spark, folder, order):
    train_rows = [*make_edge_case_rows(long_words=20_000), *map(zipf_text, range(30))]
    texts = [row[1] if isinstance(row, tuple) else row for row in train_rows]
    fit_kneser_ney(
        add_conflicting_columns(make_documents_df(spark, train_rows)),
        order,
        folder,
        shard_bytes=30_000,
    )
    model = KneserNeyModel.load(folder)
    reference = ReferenceKneserNey(texts, order)
    assert (
        list(FALLBACK_DISCOUNTS)
        != model.discounts[-1]
        == pytest.approx(reference.discounts[order][1:])
    )

    scored_rows = model.score(
        add_conflicting_columns(
            make_documents_df(
                spark, [*train_rows, zipf_text(99), "É never </s> seen w1"]
            )
        )
    ).collect()
    assert len(scored_rows) == len(train_rows) + 2
    for row in scored_rows:
        in_vocab = [
            reference.occurrences[ngram[-1]] > 0
            for ngram in reference.grams(row["text"])
        ]
        assert (row["n_tokens"], row["n_known"]) == (len(in_vocab), sum(in_vocab))
        assert row["score"] == pytest.approx(reference.score(row["text"]))


@pytest.mark.parametrize(
    "context", [("begin", "begin"), ("begin", b"w1"), (b"w1", b"w2"), (b"new", b"w1")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(map(zipf_text, range(30)), 3)
    assert sum(
        reference.probability(context, token)
        for token in [*reference.occurrences, "unknown"]
    ) == pytest.approx(1)


def test_estimate_discounts():
    assert estimate_discounts(100, 50, 30, 20) == pytest.approx([0.5, 1.1, 3 - 4 / 3])
    assert (
        estimate_discounts(9, 0, 1, 1)
        == estimate_discounts(9, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_handles_empty_input_and_empty_shards(spark, folder):
    untrained_model = fit_kneser_ney(make_documents_df(spark, []), folder=folder)
    assert untrained_model.score(make_documents_df(spark, ["a b"])).first()[2:] == (
        3,
        0,
        0,
        0,
        1,
    )
    assert untrained_model.score(make_documents_df(spark, [])).collect() == []
    scored_df = fit_kneser_ney(
        make_documents_df(spark, ["a a a a a a"]), shard_bytes=1
    ).score(make_documents_df(spark, ["a b"]))
    assert scored_df.first()["score"] == pytest.approx(
        ReferenceKneserNey(["a " * 6], 2).score("a b")
    )
    with pytest.raises(FileExistsError):
        fit_kneser_ney(make_documents_df(spark, []), folder=folder)


def test_perplexity_job_matches_unigram_sql_and_beats_baseline_on_held_out_docs(spark):
    scores = jobs.score_perplexity(spark, get_test_data_dir("sf0.01")).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_test_data_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = pa.table(connection.sql(jobs_sql.ADD_ONE_UNIGRAM_SCORES_SQL))
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out_pdf = scores.to_pandas().query("held_out")
    assert (held_out_pdf["score"] > held_out_pdf["base_score"]).mean() > 0.9
