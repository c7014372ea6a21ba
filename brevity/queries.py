"""Table-level entry points: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the project's Parquet tables (``posts.parquet``,
``topic_lines.parquet``, ...). These functions only wire tables to the
operators and plans; the work is in those modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brevity.functions import tokens
from brevity import session as sess
from brevity.operators import collector, corpus, filters, history, logs, sketches, trends
from brevity.plans import topics, validation
from brevity.streaming import collector as stream_collector
from brevity.streaming import ingest
from brevity.sources import tables

# --------------------------------------------------------------------------- trends


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag occurrence with its piece position: ``(post_id, pos, tag)``."""
    return trends.hashtag_positions(tables.posts(spark, folder))


def tag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-feed occurrences and posts per tag: ``(tag, n, n_posts)``."""
    return trends.tag_totals(tables.posts(spark, folder))


def sliding_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag occurrences per 600 s arrival window sliding by 8 s: ``(window_end, tag, n)``."""
    return trends.sliding_tag_counts(tables.posts(spark, folder))


def distinct_tags_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tags and occurrences per window: ``(window_end, n_tags, n_occurrences)``."""
    return trends.window_totals(trends.sliding_tag_counts(tables.posts(spark, folder)))


def rank_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag of every window with its rank: ``(window_end, tag, n, rank)``."""
    posts = tables.posts(spark, folder)
    parts = trends.parts_for(posts)
    ranked = trends.rank_tags(trends.sliding_tag_counts(posts, parts=parts).repartition(parts, "window_end"))
    return ranked.select("window_end", "tag", "n", "rank")


def trending_top_k(spark: SparkSession, folder: str, k: int = trends.TOP_K) -> DataFrame:
    """The ``k`` most used tags per window: ``(window_end, rank, tag, n)``."""
    posts = tables.posts(spark, folder)
    return trends.top_k(trends.sliding_tag_counts(posts, parts=trends.parts_for(posts)), k)


def _boards(posts: DataFrame) -> DataFrame:
    parts = trends.parts_for(posts)
    return trends.leaderboards(trends.sliding_tag_counts(posts, parts=parts), parts=parts)


def trending_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 per window with the distinct-tag total: ``(window_end, rank, tag, n, total)``."""
    return _boards(tables.posts(spark, folder))


def trend_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay of a tag in the top 10, with its length, height and accounts; see ``history.trend_history``."""
    posts = tables.posts(spark, folder)
    board = sess.stage(trends.top_k(trends.sliding_tag_counts(posts, parts=trends.parts_for(posts))), "trend-history-board")
    return history.trend_history(posts, board)


def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """The text report per window, which is also written as text: ``(window_end, line_no, line)``."""
    board = _boards(tables.posts(spark, folder))
    lines = sess.stage(trends.report_lines(board), "trend-report")
    trends.write_report(lines, sess.scratch_dir(spark, "trend-report-text"))
    return lines


def multi_horizon_trends(spark: SparkSession, folder: str) -> DataFrame:
    """60 s and 10 s leaderboards sliding by 2 s: ``(horizon_s, window_end, rank, tag, n, total)``."""
    return trends.multi_horizon_leaderboards(tables.posts(spark, folder))


def tracked_trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboards fed only by posts matching a tracked phrase."""
    matching = filters.match_phrases(tables.posts(spark, folder), tables.track_phrases(spark, folder))
    return trends.leaderboards(trends.sliding_tag_counts(matching))


def event_time_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per 600 s window on posting time, a row counting only if received within 600 s of the end."""
    panes = trends.late_limited_panes(tables.posts(spark, folder))
    return trends.windows_from_panes(panes)


def event_time_trending_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 per posting-time window under the lateness rule, with totals."""
    panes = trends.late_limited_panes(tables.posts(spark, folder))
    return trends.leaderboards(trends.windows_from_panes(panes))


def heavy_hitter_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags with at least 0.1 % of all occurrences: ``(tag, n_est)``."""
    return sketches.heavy_hitters(tables.posts(spark, folder))


def approx_distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct tags per window: ``(window_end, n_tags_est)``."""
    return sketches.approx_distinct_tags(tables.posts(spark, folder))


def approx_trending_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 per window from bounded per-pane summaries: ``(window_end, rank, tag, n_est)``."""
    return sketches.approx_top_k(tables.posts(spark, folder))


def rising_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tags of every window that grew most over the window before: ``(window_end, rank, tag, n, n_before)``."""
    return trends.rising(trends.window_growth(trends.pane_counts(trends.tag_occurrences(tables.posts(spark, folder)))))


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """For every tag the ten most closely tied to it: ``(tag, rank, other, n, n_both, similarity)``."""
    return trends.related_tags(tables.posts(spark, folder))


# --------------------------------------------------------------------------- filters


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows matching any tracked phrase: ``(post_id, matched)``."""
    return filters.keyword_filter(tables.posts(spark, folder), tables.track_phrases(spark, folder))


def language_filter(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    """Rows in language ``lang`` exactly: ``(post_id, text)``."""
    return filters.language_filter(tables.posts(spark, folder), lang)




# --------------------------------------------------------------------------- logs and collector


def substring_line_counts(spark: SparkSession, folder: str, substrings: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Log lines containing each substring: ``(substring, n_lines)``."""
    return logs.substring_line_counts(tables.log_lines(spark, folder), list(substrings))


def collector_batch_manifest(spark: SparkSession, folder: str, quota: int = collector.QUOTA) -> DataFrame:
    """English posts per 3 s arrival batch with running totals, up to the quota batch."""
    return collector.batch_manifest(tables.posts(spark, folder), quota)


def collected_english_posts(spark: SparkSession, folder: str, quota: int = collector.QUOTA) -> DataFrame:
    """Rows the collector archives, computed over the whole table: ``(batch_id, post_id, text)``."""
    return collector.archived_rows(tables.posts(spark, folder), quota)


def archived_lines(spark: SparkSession, folder: str, quota: int = collector.QUOTA) -> DataFrame:
    """The collector's text archive as lines: ``(batch_id, line)``."""
    return collector.archive_lines(collector.archived_rows(tables.posts(spark, folder), quota))


# --------------------------------------------------------------------------- corpus


def relabel_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snippet lines rewritten as ``label:words``: ``(line_no, source_file, value)``.

    The lines are also written as text, one folder per source file.
    """
    relabelled = corpus.relabel(tables.snippet_lines(spark, folder)).select("line_no", "source_file", "value")
    corpus.write_lines(relabelled, sess.scratch_dir(spark, "relabelled-corpus"), partition_by="source_file")
    return relabelled


def parse_labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid labelled lines: ``(line_no, label, text)``."""
    return corpus.parse_labeled(tables.topic_lines(spark, folder))


def rejected_labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled lines that cannot be parsed, written to a quarantine table: ``(line_no, value, reason)``."""
    return sess.stage(corpus.reject_labeled(tables.topic_lines(spark, folder)), "quarantined-lines")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The split of every valid line: ``(line_no, split)``."""
    return corpus.assign_split(corpus.parse_labeled(tables.topic_lines(spark, folder))).select("line_no", "split")


def split_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per split and label: ``(split, label, n)``."""
    return corpus.split_row_counts(corpus.parse_labeled(tables.topic_lines(spark, folder)))


# --------------------------------------------------------------------------- post text


def _post_tokens(spark: SparkSession, folder: str, expr) -> DataFrame:
    return tables.posts(spark, folder).select("post_id", expr.alias("tokens"))


def split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every post split at single spaces: ``(post_id, tokens)``."""
    return _post_tokens(spark, folder, tokens.split_tokens("text"))


def expand_slang(spark: SparkSession, folder: str) -> DataFrame:
    """Post tokens with slang terms replaced by their words: ``(post_id, tokens)``."""
    lex = tokens.slang_map(tables.slang_terms(spark, folder))
    return _post_tokens(spark, folder, tokens.expand_slang(tokens.split_tokens("text"), lex))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded post tokens without stop words: ``(post_id, tokens)``."""
    lex = tokens.slang_map(tables.slang_terms(spark, folder))
    stops = tokens.stop_words(tables.stop_terms(spark, folder))
    return _post_tokens(spark, folder, tokens.tokenize("text", lex, stops))


def whitespace_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased posts split at every white-space character: ``(post_id, tokens)``."""
    return _post_tokens(spark, folder, tokens.whitespace_tokenize("text"))


def regex_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased runs of ASCII word characters per post: ``(post_id, tokens)``."""
    return _post_tokens(spark, folder, tokens.regex_tokenize("text"))


# --------------------------------------------------------------------------- topic classification


def _featurizer(spark: SparkSession, folder: str, stem: bool, hash_name: str = "java") -> topics.Featurizer:
    return topics.Featurizer.from_tables(
        tables.slang_terms(spark, folder), tables.stop_terms(spark, folder), stem=stem, hash_name=hash_name
    )


def _corpus(spark: SparkSession, folder: str, stem: bool, hash_name: str = "java") -> DataFrame:
    return topics.featurized_corpus(tables.topic_lines(spark, folder), _featurizer(spark, folder, stem, hash_name))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Training tokens of every valid labelled line: ``(line_no, label, tokens)``."""
    feat = _featurizer(spark, folder, stem=False)
    lines = topics.labelled_lines(tables.topic_lines(spark, folder))
    return lines.select("line_no", "label", feat.tokens(F.col("text")).alias("tokens"))


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Stemmed training tokens of every valid labelled line: ``(line_no, label, tokens)``."""
    feat = _featurizer(spark, folder, stem=True)
    lines = topics.labelled_lines(tables.topic_lines(spark, folder))
    return lines.select("line_no", "label", feat.tokens(F.col("text")).alias("tokens"))


def _hashed_long(spark: SparkSession, folder: str, hash_name: str) -> DataFrame:
    feat = _featurizer(spark, folder, stem=False, hash_name=hash_name)
    lines = topics.labelled_lines(tables.topic_lines(spark, folder))
    return topics.term_frequencies(feat.featurize(lines))


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per line and bucket under the 31-multiplier hash: ``(line_no, bucket, tf)``."""
    return _hashed_long(spark, folder, "java").select("line_no", "bucket", "tf")


def hashing_tf_murmur3(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per line and bucket under MurmurHash3: ``(line_no, bucket, tf)``."""
    return _hashed_long(spark, folder, "murmur3").select("line_no", "bucket", "tf")


def idf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Training-only document frequencies and idf weights: ``(bucket, df, idf)``."""
    featurized = _corpus(spark, folder, stem=False)
    model = topics.fit_idf(featurized.where(F.col("split") == "train"))
    return topics.idf_rows(spark, model)


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights of every valid line: ``(line_no, split, label, bucket, weight)``."""
    featurized = _corpus(spark, folder, stem=False)
    model = topics.fit_idf(featurized.where(F.col("split") == "train"))
    return topics.tfidf_long(topics.term_frequencies(featurized), topics.idf_rows(spark, model))


def hashed_points_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first four valid lines with their hashed term counts: ``(line_no, label, buckets, counts)``."""
    feat = _featurizer(spark, folder, stem=False)
    first = topics.labelled_lines(tables.topic_lines(spark, folder)).orderBy("line_no").limit(topics.PREVIEW)
    return topics.preview(feat.featurize(first))


def _nb(spark: SparkSession, folder: str, stem: bool):
    featurized = _corpus(spark, folder, stem=stem)
    model = topics.fit_topic_model(featurized, _featurizer(spark, folder, stem))
    return featurized, model


def nb_train(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes priors and log probabilities per class and bucket: ``(label, bucket, prior, theta)``."""
    _, model = _nb(spark, folder, stem=False)
    return topics.nb_parameters(spark, model)


def _nb_scored(spark: SparkSession, folder: str, stem: bool) -> DataFrame:
    featurized, model = _nb(spark, folder, stem)
    return model.score(featurized).select("line_no", "split", "label", "prediction")


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes topic of every valid line: ``(line_no, split, label, prediction)``."""
    return _nb_scored(spark, folder, stem=False)


def nb_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test accuracy of naive Bayes: ``(split, n, correct, accuracy)``."""
    return topics.accuracy_by_split(_nb_scored(spark, folder, stem=False))


def nb_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test lines by true label and prediction: ``(label, prediction, n)``."""
    return topics.confusion_matrix(_nb_scored(spark, folder, stem=False))


def nb_class_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per-topic precision on the test lines: ``(label, tp, fp, precision)``."""
    return topics.class_precision(_nb_scored(spark, folder, stem=False))


def topic_top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each topic's strongest hash buckets with the training words behind them: ``(label, rank, bucket, theta, terms)``."""
    featurized, model = _nb(spark, folder, stem=False)
    return topics.topic_top_terms(featurized, model, k)


def cross_validate_classifiers(spark: SparkSession, folder: str, folds: int = validation.FOLDS) -> DataFrame:
    """Both classifiers in every fold: ``(model, fold, n, correct, accuracy)``; the means are written to a table."""
    by_fold = sess.stage(validation.cross_validate(_corpus(spark, folder, stem=True), folds=folds), "cross-validation")
    sess.stage(validation.mean_accuracy(by_fold), "mean-accuracy")
    return by_fold


def stop_word_stems(spark: SparkSession, folder: str) -> DataFrame:
    """How removing stop words before stemming differs from stemming first, line by line.

    ``(line_no, label, stems, stems_first, n_buckets, n_changed)``; the share of changed
    buckets over all lines is written to a table.
    """
    feat = _featurizer(spark, folder, stem=False)
    lines = topics.labelled_lines(tables.topic_lines(spark, folder))
    both = topics.stems_in_both_orders(lines, feat)
    compared = sess.stage(topics.compare_buckets(both, feat.num_buckets), "stop-word-stems")
    share = F.try_divide(F.sum("n_changed"), F.sum("n_buckets")).alias("changed_share")
    sess.stage(compared.agg(share), "stop-word-stems-share")
    return compared


def topic_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Test lines scored with a published naive Bayes model: ``(line_no, prediction)``.

    A training run publishes the model; scoring starts from a new session, which knows of
    the model only what was saved.
    """
    path = sess.scratch_dir(spark, "topic-model")
    publish_topic_model(spark, folder, path, stem=False)
    return score_test_lines(spark.newSession(), folder, path)


def score_test_lines(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The scoring run: predictions of the model saved at ``path`` for the test lines, ``(line_no, prediction)``."""
    model = load_topic_model(spark, folder, path)
    test = topics.labelled_lines(tables.topic_lines(spark, folder)).where(F.col("split") == "test")
    return model.score(model.featurizer.featurize(test)).select("line_no", "prediction")


def classify_topics_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic job with stemming and naive Bayes: ``(split, n, correct, accuracy)``.

    The job first writes a preview of four hashed lines.
    """
    featurized, model = _nb(spark, folder, stem=True)
    sess.stage(topics.preview(featurized), "topic-job-preview")
    return topics.accuracy_by_split(model.score(featurized))


def _lr(spark: SparkSession, folder: str):
    featurized = _corpus(spark, folder, stem=True)
    model = topics.fit_topic_model(featurized, _featurizer(spark, folder, True), kind="logistic")
    return featurized, model


def classify_topics_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic job with logistic regression: ``(split, n, correct, precision)``."""
    featurized, model = _lr(spark, folder)
    return topics.accuracy_by_split(model.score(featurized), metric="precision")


def logreg_train(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero coefficients of the logistic model: ``(class, bucket, coefficient)``."""
    _, model = _lr(spark, folder)
    return topics.lr_coefficients(spark, model)


def logreg_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression topic of every valid line: ``(line_no, split, label, prediction)``."""
    featurized, model = _lr(spark, folder)
    return model.score(featurized).select("line_no", "split", "label", "prediction")


def logreg_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions before saving the logistic model and after: ``(line_no, prediction, prediction_before)``."""
    featurized, model = _lr(spark, folder)
    before = model.score(featurized.where(F.col("split") == "test")).select("line_no", F.col("prediction").alias("prediction_before"))
    before = sess.stage(before, "logistic-predictions")
    path = sess.scratch_dir(spark, "logistic-model")
    model.save(spark, path)
    return score_test_lines(spark.newSession(), folder, path).join(before, "line_no")


def classify_raw_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel the raw training file, write it as text, then run the naive Bayes job on it."""
    raw = tables.snippet_lines(spark, folder).where(F.col("source_file") == "train.txt")
    relabelled = corpus.relabel(raw)
    # The text files hold the lines alone; the table also has their numbers, by which they are split.
    out = sess.scratch_dir(spark, "relabelled-snippets")
    corpus.write_lines(relabelled, out, partition_by="source_file")
    feat = _featurizer(spark, folder, stem=True)
    featurized = topics.featurized_corpus(relabelled.select("line_no", "value"), feat)
    model = topics.fit_topic_model(featurized, feat)
    return topics.accuracy_by_split(model.score(featurized))


def evaluate_test_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the raw training file, evaluate on the test file: ``(label, n, predicted, correct, precision, recall)``.

    Both files are relabelled and written as text, which is what training and testing read.
    The overall accuracy is written to a table.
    """
    raw = tables.snippet_lines(spark, folder).where(F.col("source_file").isin("train.txt", "test.txt"))
    out = sess.scratch_dir(spark, "relabelled-snippets")
    corpus.write_lines(corpus.relabel(raw), out, partition_by="source_file")
    split = F.when(F.col("source_file") == "train.txt", "train").otherwise("test")
    feat = _featurizer(spark, folder, stem=True)
    featurized = topics.featurized_files(corpus.read_lines(spark, out).withColumn("split", split), feat)
    scored = topics.fit_topic_model(featurized, feat).score(featurized.where(F.col("split") == "test"))
    report = sess.stage(topics.per_class_report(scored), "test-snippets")
    sess.stage(report.agg(F.try_divide(F.sum("correct"), F.sum("n")).alias("accuracy")), "test-snippets-accuracy")
    return report


# --------------------------------------------------------------------------- points and forests


# --------------------------------------------------------------------------- streams


def publish_topic_model(spark: SparkSession, folder: str, path: str, stem: bool = True) -> None:
    """The training run: fit the naive Bayes topic model and save it with its idf weights for later runs."""
    featurized, model = _nb(spark, folder, stem=stem)
    model.save(spark, path)
    featurized.unpersist()


def load_topic_model(spark: SparkSession, folder: str, path: str) -> topics.TopicModel:
    """A published model, with the lexicons of ``folder``."""
    return topics.TopicModel.load(spark, path, tables.slang_terms(spark, folder), tables.stop_terms(spark, folder))


def hashtag_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics of the English posts that carry each tag, next to those of all: ``(tag, topic, n, n_tag, lift)``."""
    _, model = _nb(spark, folder, stem=False)
    english = tables.posts(spark, folder).where("lang = 'en'").select("text")
    scored = model.score(model.featurizer.featurize(english)).select("text", topics.topic_names(F.col("prediction")).alias("topic"))
    return trends.tag_topics(sess.stage(scored, "classified-posts"))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"DataFrame", "SparkSession", "F"}]
