"""Each job with a SQL statement of its result must agree with DuckDB on the test tables."""

from pathlib import Path

import pytest

from conftest import as_multiset, duck
from wryspark.plans import batching, loading, naive_bayes, profiles, splits, tokens, validation, vocabulary

SQL_DIR = Path(__file__).resolve().parents[1] / "wryspark" / "plans" / "sql"

JOBS = {
    "word_tokens": tokens.word_tokens,
    "whitespace_tokens": tokens.whitespace_tokens,
    "punct_tokens": tokens.punct_tokens,
    "lowercase_tokens": tokens.lowercase_tokens,
    "stop_word_filtered_tokens": tokens.stop_word_filtered_tokens,
    "min_length_padding": tokens.min_length_padding,
    "corpus_unigrams": tokens.corpus_unigrams,
    "count_vocabulary": vocabulary.count_vocabulary,
    "sequence_vocabulary": vocabulary.sequence_vocabulary,
    "label_vocabulary": vocabulary.label_vocabulary,
    "label_ids": vocabulary.label_ids,
    "token_id_sequences": vocabulary.token_id_sequences,
    "doc_term_counts": vocabulary.doc_term_counts,
    "top_review_vocabulary": vocabulary.top_review_vocabulary,
    "corpus_summary": vocabulary.corpus_summary,
    "vector_coverage": vocabulary.vector_coverage,
    "embedding_matrix": vocabulary.embedding_matrix,
    "embedded_sequences": vocabulary.embedded_sequences,
    "top_oov_tokens": vocabulary.top_oov_tokens,
    "holdout_split": splits.holdout_split,
    "train_valid_test_split": splits.train_valid_test_split,
    "label_balance_by_split": splits.label_balance_by_split,
    "resplit_labeled_comments": splits.resplit_labeled_comments,
    "length_batches": batching.length_batches,
    "batch_padding_waste": batching.batch_padding_waste,
    "padded_batches": batching.padded_batches,
    "shuffled_training_batches": batching.shuffled_training_batches,
    "reply_pair_batches": batching.reply_pair_batches,
    "review_corpus_batches": batching.review_corpus_batches,
    "token_length_profile": profiles.token_length_profile,
    "split_text_leakage": profiles.split_text_leakage,
    "repeated_comment_texts": profiles.repeated_comment_texts,
    "load_labeled_comments": loading.load_labeled_comments,
    "load_unlabeled_comments": loading.load_unlabeled_comments,
    "load_review_corpus": loading.load_review_corpus,
    "load_checkpoint": loading.load_checkpoint,
    "load_word_vectors": loading.load_word_vectors,
    "preview_comments": loading.preview_comments,
    "nb_holdout_accuracy": naive_bayes.nb_holdout_accuracy,
    "nb_holdout_accuracy_stopwords": naive_bayes.nb_holdout_accuracy_stopwords,
    "nb_holdout_accuracy_train_vocab": naive_bayes.nb_holdout_accuracy_train_vocab,
    "nb_holdout_confusion": naive_bayes.nb_holdout_confusion,
    "nb_accuracy_by_subreddit": naive_bayes.nb_accuracy_by_subreddit,
    "nb_model": naive_bayes.nb_model,
    "nb_scores": naive_bayes.nb_scores_job,
    "nb_submission": naive_bayes.nb_submission,
    "nb_submission_stopwords": naive_bayes.nb_submission_stopwords,
    "text_setting_search": validation.text_setting_search,
    "suspect_labels": validation.suspect_labels,
    "monthly_backtest": validation.monthly_backtest,
    "nb_top_terms_per_class": naive_bayes.nb_top_terms_per_class,
}


def test_every_sql_file_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(JOBS)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    from conftest import data_root

    data_dir = str(data_root() / folder)
    got = JOBS[name](spark, data_dir)
    con = duck(data_dir)
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    want_cols = rel.columns
    want = rel.fetchall()
    assert got.columns == want_cols
    assert as_multiset(got.collect()) == as_multiset(want)
