"""Document toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Labels may be given per sentence or per document. Every sentence of a clean text is labelled clean. Most sentences in
a toxic text are harmless, so only those containing a cue word are labelled toxic. Cue words are learned: they are the
words that best explain their texts' toxic labels. Every cue in the training sentences is a Nyström landmark, so the
SVM covers all insults seen in training. The most similar harmless words (hard negatives) are also used as landmarks.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import sigmoid
from riskloom.llm.batches import byte_view, iter_chunk_ranges, concat_ranges, run_bounds
from riskloom.llm.frames import prepare_for_python_tasks, task_count, clean_text_column
from riskloom.llm.string_kernel import KernelSVM, Landmarks, fit_kernel_svm
from riskloom.sources.scratch import Workspace, workspace
from riskloom.sources.small_tables import materialize_lookup_table

BATCH_BYTES = 1 << 22
MAX_WORD_CHARS = 48
MAX_SENTENCE_WORDS = 32
# A word is not a cue for a text if another word in it has more than this many times its evidence.
CUE_DOMINANCE_FACTOR = 3
STEM_CHARS = 4
# Minimum log-likelihood ratio for a word's association with toxic texts to count as significant.
MIN_CUE_LOG_LIKELIHOOD_RATIO = 7.5
AUGMENTED_SAMPLE_COST = 0.1
CALIBRATION_FEATURES = ["peak", "hits", "density"]
# Digits and symbols that replace letters in obfuscated (leetspeak) words.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}


@dataclass(frozen=True)
class ToxicityParams:
    """Training size limits and the SVM penalty ``cost`` for margin violations.

    Training samples about ``max_texts`` labelled texts per class by text hash. From these it takes up to
    ``max_sentences`` each of toxic sentences, clean sentences and hard negatives (harmless words similar to cue words).
    The ``n_look_alikes`` most similar hard negatives are used as landmarks along with the cue words.
    """

    max_texts: int = 8_000
    max_sentences: int = 6_000
    n_look_alikes: int = 128
    cost: float = 10.0
    seed: int = 42


def _normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase words, decode ``LEET_SUBSTITUTIONS`` before or between letters, and strip other non-letters."""
    lower = pc.utf8_lower(raw_words)
    is_obfuscated = pc.match_substring_regex(
        lower, rf"[{''.join(LEET_SUBSTITUTIONS)}]\pL"
    )
    decoded = pc.replace_substring_regex(
        lower.filter(is_obfuscated), r"[^\pL\pN]+$", ""
    )
    for symbol, letter in LEET_SUBSTITUTIONS.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_substring_regex(
        pc.replace_with_mask(lower, is_obfuscated, decoded), r"\PL+", ""
    )


def _tokenize_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the normalized words, an end-of-sentence flag per word, and each text's word offsets."""
    tokens = pc.utf8_split_whitespace(texts)
    raw_words = pc.dictionary_encode(tokens.flatten())
    if pc.any(pc.greater(pc.utf8_length(raw_words.dictionary), MAX_WORD_CHARS)).as_py():
        chunked = pc.utf8_rtrim(
            pc.replace_substring_regex(
                raw_words.dictionary, f"(.{{{MAX_WORD_CHARS}}})", r"\1 "
            ),
            " ",
        )
        return _tokenize_words(
            pc.binary_join(
                pa.ListArray.from_arrays(
                    tokens.offsets, chunked.take(raw_words.indices)
                ),
                " ",
            )
        )
    raw_ids = raw_words.indices.to_numpy()
    is_sentence_end = pc.match_substring_regex(raw_words.dictionary, "[.!?]$").to_numpy(
        zero_copy_only=False
    )
    normalized = pc.dictionary_encode(_normalize_words(raw_words.dictionary))
    vocabulary = normalized.dictionary
    word_ids = normalized.indices.to_numpy()[raw_ids]
    offsets = tokens.offsets.to_numpy()

    # Join runs of three or more single letters into a word, which replaces the run's first letter.
    letter_indices = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    )
    run_offsets = _subdivide_offsets(
        run_bounds(
            letter_indices - np.arange(len(letter_indices)),
            np.searchsorted(offsets, letter_indices, "right"),
        ),
        MAX_WORD_CHARS,
    )
    joined_words = pc.binary_join(
        pa.ListArray.from_arrays(
            run_offsets, vocabulary.take(word_ids[letter_indices])
        ),
        "",
    )
    long_runs = np.flatnonzero(np.diff(run_offsets) >= 3)
    word_ids[letter_indices[run_offsets[long_runs]]] = len(vocabulary) + np.arange(
        len(long_runs)
    )
    vocabulary = pa.concat_arrays(
        [vocabulary, joined_words.take(long_runs), pa.array([""])]
    )

    # Blank out consecutive duplicates so that repeating a harmless, insult-like word cannot accumulate a toxic score.
    is_repeat = np.append(False, word_ids[1:] == word_ids[:-1])
    is_repeat[offsets[:-1]] = False
    word_ids[is_repeat] = len(vocabulary) - 1
    return (
        pa.DictionaryArray.from_arrays(word_ids, vocabulary),
        is_sentence_end[raw_ids],
        offsets,
    )


def _subdivide_offsets(offsets: np.ndarray, max_size: int) -> np.ndarray:
    """Insert extra offsets so that consecutive offsets are at most ``max_size`` apart."""
    n_parts = -(-np.diff(offsets) // max_size)
    return np.append(
        np.repeat(offsets[:-1], n_parts) + max_size * concat_ranges(0, n_parts),
        offsets[-1],
    ).astype(np.int32)


def split_sentences(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Return all sentences as word lists, and each text's sentence offsets. Every text has at least one sentence.

    Symbols that do not substitute for a letter are stripped, and consecutive duplicate words are blanked out. Overlong
    words and sentences are split, never truncated.
    """
    words, is_sentence_end, offsets = _tokenize_words(texts)
    is_sentence_start = np.append(False, is_sentence_end)
    is_sentence_start[offsets] = True
    bounds = _subdivide_offsets(np.flatnonzero(is_sentence_start), MAX_SENTENCE_WORDS)
    return pa.ListArray.from_arrays(bounds, words), np.searchsorted(bounds, offsets)


def _compute_calibration_features(svm: KernelSVM, text: Column) -> Column:
    """Compute a text's ``CALIBRATION_FEATURES``: maximum sentence margin, total hits and hits per hundred words."""

    @F.arrow_udf(", ".join(f"{name} double" for name in CALIBRATION_FEATURES))
    def extract_features(texts: pa.Array) -> pa.Array:
        chunks = [
            split_sentences(texts[start:end])
            for start, end in iter_chunk_ranges(byte_view(texts)[1], BATCH_BYTES)
        ]
        features = []
        for (sentences, offsets), margins in zip(
            chunks, svm.margins([chunk for chunk, _ in chunks]), strict=True
        ):
            hits = np.add.reduceat(np.clip(margins + 0.5, 0, 3) / 1.5, offsets[:-1])
            n_words = np.diff(sentences.offsets.to_numpy()[offsets])
            peak = np.clip(np.maximum.reduceat(margins, offsets[:-1]), -1, 1)
            features.append(
                [peak, np.log1p(hits), np.log1p(100 * hits / np.maximum(n_words, 20))]
            )
        return pa.StructArray.from_arrays(
            list(np.hstack(features)), CALIBRATION_FEATURES
        )

    return extract_features(text)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and the logistic calibration that maps its output to a toxicity probability."""

    machine: KernelSVM
    intercept: float
    slopes: tuple[float, ...]

    def score(self, text_col: str = "text") -> Column:
        """Return the toxicity probability (0 to 1) of the full text. Null is treated as empty, harmless text."""
        features = _compute_calibration_features(
            self.machine, clean_text_column(text_col)
        )
        log_odds = sum(
            (
                slope * features[name]
                for name, slope in zip(CALIBRATION_FEATURES, self.slopes, strict=True)
            ),
            self.intercept,
        )
        return sigmoid(log_odds)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a toxicity score to every row of ``docs`` as ``score_col``, replacing any column of that name.

    Each score depends only on the row's text, which may be any length. Null is treated as empty text. Empty input
    produces empty output.
    """
    return prepare_for_python_tasks(docs).withColumn(score_col, model.score(text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving all columns.

    Null and empty texts score as harmless. Duplicate rows are all kept or all dropped. Empty input produces empty output.
    """
    return prepare_for_python_tasks(docs).filter(model.score(text_col) < threshold)


def fit_toxicity(
    labelled_df: DataFrame,
    params: ToxicityParams = ToxicityParams(),
    *,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on texts labelled 1 (toxic) or 0 (clean). Other columns are ignored.

    Rows with a null or any other label are dropped. Null is treated as empty text, and texts are deduplicated per label.
    If a class is missing or no word separates the classes, every text is scored with the smoothed toxic label rate.
    """
    train_df = labelled_df.filter(F.col(label_col).cast("int").isin(0, 1))
    train_df = train_df.select(
        clean_text_column(text_col).alias("text"),
        F.col(label_col).cast("boolean").alias("toxic"),
    )
    with workspace(labelled_df.sparkSession) as scratch:
        class_counts = dict(train_df.groupBy("toxic").count().collect())
        class_weights = [
            max(class_counts.get(toxic, 0) / params.max_texts, 1.0)
            for toxic in (False, True)
        ]
        sample_df = _sample_by_class(train_df, class_weights, params.seed, scratch)
        sentences_df = scratch.store(_explode_sentences(sample_df))
        doc_freq_df = scratch.store(_count_document_frequencies(sentences_df))
        prior = sample_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        toxic_forms_df = (
            _find_toxic_forms(doc_freq_df.limit(0), 0.5)
            if prior in (None, 0, 1)
            else _find_toxic_forms(doc_freq_df, prior)
        )
        svm = _fit_sentence_classifier(
            sentences_df,
            doc_freq_df,
            scratch.store(
                _select_cue_words(sentences_df, scratch.store(toxic_forms_df))
            ),
            params,
        )
        features_df = sample_df.select(
            "toxic", _compute_calibration_features(svm, F.col("text")).alias("evidence")
        )
        intercept, *slopes = _fit_platt_scaling(
            features_df.select("toxic", "evidence.*").toArrow(), class_weights
        )
    return ToxicityModel(svm, intercept, tuple(slopes))


def _sample_by_class(
    df: DataFrame, class_weights: list[float], seed: int, scratch: Workspace
) -> DataFrame:
    """Sample distinct texts at a rate of ``1 / class_weights[label]`` and add a ``digest`` hash column."""
    weight = F.when(F.col("toxic"), class_weights[True]).otherwise(class_weights[False])
    hashed_df = df.withColumn("digest", F.xxhash64(F.lit(seed), "text"))
    sample_df = hashed_df.filter(F.pmod("digest", 1 << 40) / (1 << 40) * weight < 1)
    return scratch.store(sample_df.distinct().repartition(min(task_count(df), 64)))


def _explode_sentences(sample_df: DataFrame) -> DataFrame:
    """Return one ``digest, toxic, words`` row per sentence, where ``toxic`` is the label of the source text."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_chunk_ranges(
                byte_view(batch["text"])[1], BATCH_BYTES
            ):
                sentences, offsets = split_sentences(batch["text"][start:end])
                parent_rows = batch.select(["digest", "toxic"]).take(
                    np.repeat(np.arange(start, end), np.diff(offsets))
                )
                yield parent_rows.append_column(
                    "words", sentences.cast(pa.list_(pa.string()))
                )

    return sample_df.mapInArrow(
        explode_batches, "digest long, toxic boolean, words array<string>"
    )


def _extract_word_forms(sentences_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into its forms: the word itself and a prefix stem that pools evidence across related words."""
    words_df = sentences_df.select(
        "digest", "toxic", F.explode("words").alias("word")
    ).filter("word != ''")
    stem = F.when(
        F.length("word") > STEM_CHARS,
        F.concat(F.left("word", F.lit(STEM_CHARS)), F.lit("-")),
    )
    return words_df.withColumn("form", F.explode(F.array("word", stem))).filter(
        "form is not null"
    )


def _count_document_frequencies(sentences_df: DataFrame) -> DataFrame:
    """Count the texts (``n_texts``) and toxic texts (``n_toxic``) that contain each ``form``."""
    forms_df = _extract_word_forms(sentences_df).drop("word").distinct()
    return forms_df.groupBy("form").agg(
        F.count("*").alias("n_texts"), F.count_if("toxic").alias("n_toxic")
    )


def _find_toxic_forms(doc_freq_df: DataFrame, prior: float) -> DataFrame:
    """Return forms found mostly in toxic texts, with their log-likelihood ratio against the prior as ``evidence``."""
    toxic_rate = F.col("n_toxic") / F.col("n_texts")
    divergence = toxic_rate * F.log(toxic_rate / prior) + F.zeroifnull(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - prior))
    )
    toxic_forms_df = doc_freq_df.filter(
        (toxic_rate >= (3 + prior) / 4) & (F.col("n_toxic") > 1)
    )
    return toxic_forms_df.select(
        "form", (F.col("n_texts") * divergence).alias("evidence")
    )


def _select_cue_words(sentences_df: DataFrame, toxic_forms_df: DataFrame) -> DataFrame:
    """Select each ``word`` whose evidence is not dominated by another word's in at least one toxic text.

    This excludes the many words that only appear toxic because a toxic text shares them with its near-duplicates.
    """
    min_evidence = min(
        MIN_CUE_LOG_LIKELIHOOD_RATIO,
        0.7 * (toxic_forms_df.agg(F.max("evidence")).first()[0] or 0),
    )
    significant_df = materialize_lookup_table(
        toxic_forms_df.filter(F.col("evidence") >= min_evidence)
    )
    candidates_df = (
        _extract_word_forms(sentences_df.filter("toxic"))
        .join(significant_df, "form")
        .distinct()
    )
    candidates_df = candidates_df.groupBy("digest", "word").agg(
        F.sum("evidence").alias("evidence")
    )
    candidates_df = candidates_df.withColumn(
        "strongest", F.max("evidence").over(Window.partitionBy("digest"))
    )
    return (
        candidates_df.filter(
            CUE_DOMINANCE_FACTOR * F.col("evidence") >= F.col("strongest")
        )
        .select("word")
        .distinct()
    )


def _sample_toxic_sentences(
    sentences_df: DataFrame, cues_df: DataFrame, params: ToxicityParams
) -> tuple[pa.ListArray, list[str]]:
    """Return toxic training sentences and their cues, sampled round-robin by cue so that rare cues are covered."""
    words_df = sentences_df.filter("toxic").select(
        "words", F.explode(F.array_distinct("words")).alias("word")
    )
    sort_key = F.xxhash64(F.lit(params.seed), "words")
    rank = F.row_number().over(Window.partitionBy("word").orderBy(sort_key))
    ranked_df = (
        words_df.join(materialize_lookup_table(cues_df), "word")
        .withColumn("turn", rank)
        .orderBy("turn", sort_key, "word")
    )
    sample = ranked_df.limit(params.max_sentences).toArrow()
    return sample["words"].combine_chunks().cast(pa.list_(pa.string())), sorted(
        sample["word"].unique().to_pylist()
    )


def _fit_sentence_classifier(
    sentences_df: DataFrame,
    doc_freq_df: DataFrame,
    cues_df: DataFrame,
    params: ToxicityParams,
) -> KernelSVM:
    """Select training sentences and landmarks using the cue words in ``cues_df``, then fit the SVM."""
    toxic_sentences, cues = _sample_toxic_sentences(sentences_df, cues_df, params)
    cue_landmarks = Landmarks(cues)
    if not cues:
        return KernelSVM(cue_landmarks, np.zeros(0, np.float32), -1.0)

    @F.arrow_udf("float")
    def max_cue_similarity(words: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [block.max(1) for block in cue_landmarks.kernel_blocks(words)]
            )
        )

    def collect_top(df: DataFrame, *sort_cols: Column) -> pa.ListArray:
        top_df = df.orderBy(*sort_cols, F.xxhash64(F.lit(params.seed), "words")).limit(
            params.max_sentences
        )
        return top_df.toArrow()["words"].combine_chunks().cast(pa.list_(pa.string()))

    harmless_df = doc_freq_df.filter("n_texts >= 2 * n_toxic").filter(
        ~F.col("form").endswith("-")
    )
    harmless_df = harmless_df.join(
        materialize_lookup_table(cues_df), F.col("form") == F.col("word"), "left_anti"
    )
    hard_negatives = collect_top(
        harmless_df.select(
            F.array("form").alias("words"), max_cue_similarity("form").alias("near")
        ),
        F.desc("near"),
    )
    landmarks = Landmarks(
        cues + hard_negatives[: params.n_look_alikes].flatten().to_pylist()
    )

    examples = [
        toxic_sentences,
        _augment_with_typos(toxic_sentences, cues, params.seed),
        hard_negatives,
        collect_top(sentences_df.filter("not toxic")),
    ]
    sizes = [len(group) for group in examples]
    labels = np.repeat([1, 1, -1, -1], sizes)
    costs = params.cost * np.repeat([1, AUGMENTED_SAMPLE_COST, 1, 1], sizes)
    return fit_kernel_svm(landmarks, pa.concat_arrays(examples), labels, costs)


def _augment_with_typos(
    sentences: pa.ListArray, cues: list[str], seed: int
) -> pa.ListArray:
    """Insert a random letter into each cue word so that the SVM generalizes to misspelled insults."""
    rng = random.Random(seed)
    cue_set = set(cues)
    letters = sorted(set("".join(cues)))

    def insert_typo(word: str) -> str:
        position = rng.randint(1, len(word))
        return word[:position] + rng.choice(letters) + word[position:]

    augmented = [
        [insert_typo(word) if word in cue_set else word for word in words]
        for words in sentences.to_pylist()
    ]
    return pa.array(augmented, sentences.type)


def _fit_platt_scaling(features: pa.Table, class_weights: list[float]) -> list[float]:
    """Fit Platt scaling: a logistic regression on the calibration features, with labels smoothed by class size.

    Each text is weighted by its class's inverse sampling rate, so scores stay calibrated after downsampling.
    """
    features = features.sort_by([(name, "ascending") for name in features.column_names])
    is_toxic = features["toxic"].to_numpy()
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    design = np.column_stack(
        [np.ones(len(is_toxic)), *(features[name] for name in CALIBRATION_FEATURES)]
    )
    if not (n_toxic and n_clean and np.ptp(design, axis=0).any()):
        return [
            float(np.log((n_toxic + 1) / (n_clean + 1))),
            *[0.0] * len(CALIBRATION_FEATURES),
        ]
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    coefs = np.zeros(design.shape[1])
    ridge = np.diag([1e-6] + [0.1] * len(CALIBRATION_FEATURES))
    weighted_design = design.T * np.take(class_weights, is_toxic)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = weighted_design @ (design * (probs * (1 - probs))[:, None]) + ridge
        coefs -= 0.5 * np.linalg.solve(
            hessian, weighted_design @ (probs - targets) + ridge @ coefs
        )
    return coefs.tolist()
