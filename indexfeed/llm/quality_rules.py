"""Rule-based quality filtering that compares character and common-word distributions with language profiles.

Each text gets two histograms, of character classes and of common words. These are compared with each language's
profile by Jensen-Shannon distance, and the nearest profile is used regardless of the text's own language tag.

The languages, their common words and their profiles are all learnt from the corpus. A language is a value of
``lang``. Untagged texts are grouped by their two most frequent words instead, which separates languages well
enough for aggregation. Only built-in Spark expressions are used, and document text is never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.frames import with_struct_fields
from indexfeed.operators.ordered import get_top_n_per_group
from indexfeed.storage import materialize, scratch_scope

CommonWords = Mapping[str, Sequence[str]]

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
# Matches words made only of lowercase or caseless letters and combining marks.
_PLAIN_WORD_PATTERN = r"\A[\p{Ll}\p{Lo}\p{M}]+\z"
# Prefix for language names inferred from a text's most frequent words.
_UNTAGGED_PREFIX = "untagged: "
# Lowercase letters fall in the remainder left after excluding these classes and whitespace.
_CHAR_CLASSES = (r"\p{Lu}", r"\p{N}", ".,;:?", "!", _SYMBOLS)

WORDS_PER_LANGUAGE = 20
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
METRIC_COLUMNS = [*COUNT_COLUMNS, "class_counts", "word_counts", "language"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting texts with too few words, too much repetition, or too large a distance from a profile.

    Histograms of short texts are noisy, so a distance threshold only applies to texts with at least ``min_chars``
    characters or ``min_words`` words, and is widened to allow for sampling noise at that length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 100
    class_distance: float = 0.18
    word_distance: float = 0.25


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and over its common words, with a final bin for other words.

    ``places`` holds the indices of its common words in ``word_counts``.
    """

    language: str
    classes: list[float]
    words: list[float]
    places: list[int]


def learn_common_words(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    min_documents: int = 5,
    min_untagged_share: float = 0.01,
    max_languages: int = 2_000,
) -> dict[str, list[str]]:
    """Return each language's lowercase or caseless words with the highest document frequency in the full corpus.

    A language needs at least ``min_documents`` texts of at least ``thresholds.min_words`` words. An untagged group must
    also make up ``min_untagged_share`` of all untagged texts, so that one kind of junk is not mistaken for a language.
    Texts in smaller groups are still evaluated against the nearest language. The result is collected to the driver,
    and exceeding ``max_languages`` raises ``ValueError`` rather than truncating it. Empty input yields no languages.
    """

    def extract_language_and_words(words: Column) -> Column:
        # Append an empty-string sentinel to every text, so that its count is the number of documents.
        entry = F.struct(
            _infer_language(words).alias("language"),
            F.array_append(F.array_distinct(words), "").alias("words"),
        )
        return F.when(F.size(words) >= thresholds.min_words, entry)

    doc_words = docs.select(
        _prevent_inlining(
            _let(
                _split_words(F.coalesce("text", F.lit(""))), extract_language_and_words
            )
        ).alias("found")
    )
    occurrences = doc_words.select(
        "found.language", F.explode("found.words").alias("word")
    ).filter("language IS NOT NULL")
    is_plain = F.col("word").rlike(_PLAIN_WORD_PATTERN) & (
        F.lower("word") == F.col("word")
    )
    with scratch_scope():
        # Referencing the count prevents predicate pushdown, so the word check runs on far fewer, aggregated rows.
        is_candidate = F.when(
            F.col("count") > 1, is_plain | (F.col("word") == "")
        ).otherwise(F.col("word") == "")
        doc_frequencies = (
            occurrences.groupBy("language", "word").count().filter(is_candidate)
        )
        top_words = materialize(
            get_top_n_per_group(
                doc_frequencies,
                ["language"],
                [F.desc("count"), "word"],
                WORDS_PER_LANGUAGE + 1,
                "rank",
            )
        )
        doc_counts = top_words.filter("word = ''")
        is_untagged = F.col("language").startswith(_UNTAGGED_PREFIX)
        min_untagged_docs = min_untagged_share * (
            doc_counts.filter(is_untagged).agg(F.sum("count")).first()[0] or 0
        )
        eligible_languages = doc_counts.filter(
            (F.col("count") >= min_documents)
            & (~is_untagged | (F.col("count") >= min_untagged_docs))
        )
        words_by_language = (
            top_words.filter("word != ''")
            .join(eligible_languages, "language", "left_semi")
            .groupBy("language")
        )
        languages = (
            words_by_language.agg(F.sort_array(F.collect_list("word")))
            .limit(max_languages + 1)
            .collect()
        )
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are all languages"
        )
    return dict(sorted(languages))


def compute_quality_metrics(docs: DataFrame, common_words: CommonWords) -> DataFrame:
    """Add the metrics used by the quality rules, and the ``language`` whose profile the row contributes to.

    Null text has zero counts. Each row is processed independently and in full, so a very long text needs several times
    the size of its words in executor heap. Existing columns with the same names are overwritten.

    The metrics are ``n_words``; ``word_chars``, the characters in those words; ``n_symbols``; ``n_dup_lines``,
    non-blank lines that duplicate an earlier one; ``n_repeat_words``, words covered by a repeated trigram; and the
    histograms ``class_counts`` and ``word_counts``, whose last bins count all other characters and words.
    """
    text = F.coalesce("text", F.lit(""))
    vocabulary = _build_vocabulary(common_words)
    return with_struct_fields(
        docs,
        _prevent_inlining(
            _let(
                _split_words(text),
                lambda words: _compute_text_metrics(text, words, vocabulary),
            )
        ),
        METRIC_COLUMNS,
    )


def fit_language_profiles(
    metrics_df: DataFrame,
    common_words: CommonWords,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[LanguageProfile]:
    """Aggregate histograms into one profile per ``language``. ``common_words`` must match those used for the metrics.

    Documents that fail the base rules are excluded. A second pass also excludes those rejected by the initial
    profiles, so that low-quality text does not contaminate the final ones.
    """
    initial_profiles = _aggregate_language_profiles(
        metrics_df.filter(~_fails_base_rules(thresholds)), common_words
    )
    passing_df = apply_quality_rules(metrics_df, initial_profiles, thresholds).filter(
        "kept"
    )
    refined_profiles = {
        profile.language: profile
        for profile in _aggregate_language_profiles(passing_df, common_words)
    }
    return [
        refined_profiles.get(profile.language, profile) for profile in initial_profiles
    ]


def apply_quality_rules(
    metrics_df: DataFrame,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``nearest_lang``, the ``class_distance`` and ``word_distance`` to its profile, ``base_failed`` and ``kept``.

    Distances range from 0 to 1. They are null if the text is empty or there are no profiles, in which case only the
    base rules apply. Ties between languages are broken by name. Rows are evaluated independently.
    """
    null_candidate = F.lit(None).cast(
        "struct<word_distance: double, nearest_lang: string, class_distance: double>"
    )
    candidates = [
        F.struct(
            _jensen_shannon_distance(
                _profile_word_counts(profile), "n_words", profile.words
            ).alias("word_distance"),
            F.lit(profile.language).alias("nearest_lang"),
            _jensen_shannon_distance(
                F.col("class_counts"), "word_chars", profile.classes
            ).alias("class_distance"),
        )
        for profile in profiles
    ]
    nearest = F.when(
        F.col("n_words") > 0, F.array_min(F.array(null_candidate, *candidates))
    )
    distances_df = with_struct_fields(
        metrics_df,
        _prevent_inlining(nearest),
        ["nearest_lang", "class_distance", "word_distance"],
    )
    num_chars = F.col("word_chars")
    num_words = F.col("n_words")
    is_class_outlier = (
        num_chars >= thresholds.min_chars
    ) & _exceeds_distance_threshold(
        "class_distance", thresholds.class_distance, num_chars, len(_CHAR_CLASSES)
    )
    is_word_outlier = (num_words >= thresholds.min_words) & _exceeds_distance_threshold(
        "word_distance", thresholds.word_distance, num_words, WORDS_PER_LANGUAGE
    )
    base_failed = _fails_base_rules(thresholds)
    passes_rules = ~base_failed & ~F.coalesce(
        is_class_outlier | is_word_outlier, F.lit(False)
    )
    return distances_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it inside higher-order array functions."""
    return F.transform(F.array(value), body)[0]


def _prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimiser cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace, normalised to spaces first because a literal split is several times faster than regex."""
    for whitespace_char in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _build_vocabulary(common_words: CommonWords) -> list[str]:
    return sorted({word for word_list in common_words.values() for word in word_list})


def _infer_language(words: Column) -> Column:
    """Return the ``lang`` tag, falling back to a label built from the two most frequent lowercase or caseless words.

    The result is null for an untagged text with fewer than two distinct such words.
    """

    def get_top_two_words(sorted_words: Column) -> Column:
        runs = _map_runs(
            sorted_words,
            lambda length, end: F.struct(
                (-length).alias("rank"), sorted_words[end - 1].alias("word")
            ),
        )
        return F.sort_array(F.slice(F.sort_array(runs), 1, 2)["word"])

    def format_label(top_words: Column) -> Column:
        return F.concat(
            F.lit(_UNTAGGED_PREFIX),
            F.get(top_words, 0),
            F.lit(" "),
            F.get(top_words, 1),
        )

    plain_words = F.sort_array(
        F.filter(words, lambda word: word.rlike(_PLAIN_WORD_PATTERN))
    )
    return F.coalesce(
        F.col("lang").cast("string"),
        _let(_let(plain_words, get_top_two_words), format_label),
    )


def _map_runs(
    sorted_values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(length, end)`` to each run of equal values, where ``end`` is the run's exclusive end index."""
    positions = F.transform(sorted_values, lambda _, index: index + 1)
    ends = F.filter(
        positions,
        lambda end, index: ~sorted_values[index].eqNullSafe(F.get(sorted_values, end)),
    )
    return _let(
        ends,
        lambda run_ends: F.transform(
            run_ends,
            lambda end, run_index: func(
                end - _previous_run_end(run_ends, run_index), end
            ),
        ),
    )


def _profile_word_counts(profile: LanguageProfile) -> Column:
    word_indices = F.from_json(F.lit(str(profile.places)), "array<int>")
    return _append_remainder_bin(
        F.transform(word_indices, lambda index: F.col("word_counts")[index]),
        F.col("n_words").cast("int"),
    )


def _compute_text_metrics(text: Column, words: Column, vocabulary: list[str]) -> Column:
    def build_metrics(remaining_chars: Column) -> Column:
        num_chars = F.length(F.array_join(words, ""))
        class_counts = [
            F.length(F.regexp_replace(remaining_chars, f"[^{char_class}]+", ""))
            for char_class in _CHAR_CLASSES
        ]
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": num_chars,
            "n_symbols": class_counts[-1],
            "n_dup_lines": _let(
                lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _append_remainder_bin(F.array(*class_counts), num_chars).alias(
                "class_counts"
            ),
            _append_remainder_bin(
                _common_word_counts(words, vocabulary), F.size(words)
            ).alias("word_counts"),
            _infer_language(words).alias("language"),
        )

    return _let(F.regexp_replace(text, "[a-z ]+", ""), build_metrics)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return _let(
        counts,
        lambda bins: F.array_append(
            bins, total - F.aggregate(bins, F.lit(0), lambda acc, x: acc + x)
        ),
    )


def _common_word_counts(words: Column, vocabulary: list[str]) -> Column:
    """Count each vocabulary word, including capitalised forms and forms with a trailing full stop or comma.

    Matches are sorted together with one copy of each vocabulary word, so each count is its run length minus one.
    """
    if not vocabulary:
        return F.array().cast("array<int>")
    case_variants = [
        form
        for word in vocabulary
        for form in (word, word.capitalize())
        if form.lower() == word
    ]
    forms = [form + suffix for form in case_variants for suffix in ("", ".", ",")]
    matches = F.array_join(F.filter(words, lambda word: word.isin(forms)), " ")
    normalised = F.replace(F.replace(F.lower(matches), F.lit(".")), F.lit(","))
    sorted_words = F.sort_array(
        F.split(F.rtrim(F.concat(F.lit(" ".join(vocabulary) + " "), normalised)), " ")
    )
    return _let(
        sorted_words, lambda values: _map_runs(values, lambda length, _: length - 1)
    )


def _previous_run_end(run_ends: Column, run_index: Column) -> Column:
    return F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigram hashes so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = F.arrays_zip(
        *(F.slice(words, start, num_trigrams) for start in (1, 2, 3))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["run"].isin(
                F.get(sorted_trigrams, index - 1)["run"],
                F.get(sorted_trigrams, index + 1)["run"],
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["at"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts, lambda start: F.array(start, start + 1, start + 2)
                    )
                )
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes,
            lambda trigram_hash, index: F.struct(
                trigram_hash.alias("run"), index.alias("at")
            ),
        )
        return F.when(F.size(F.array_distinct(hashes)) == num_trigrams, 0).otherwise(
            _let(F.sort_array(indexed_hashes), count_covered_words)
        )

    return _let(
        F.transform(trigrams, lambda trigram: F.xxhash64(trigram)), count_from_hashes
    )


def _fails_base_rules(thresholds: QualityThresholds) -> Column:
    num_words = F.col("n_words")
    return (num_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * num_words
    )


def _exceeds_distance_threshold(
    distance_col: str, threshold: float, sample_size: Column, num_bins: int
) -> Column:
    """Check whether a distance exceeds ``threshold`` after allowing for sampling noise.

    Noise alone gives a divergence of about ``num_bins / (8 * sample_size * ln 2)``. Three times that is allowed.
    """
    return F.pow(distance_col, 2) > threshold**2 + F.try_divide(
        F.lit(3 * num_bins / (8 * log(2))), sample_size
    )


def _jensen_shannon_distance(
    counts: Column, total_col: str, reference_probs: list[float]
) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a reference distribution with no empty bins."""
    reference = F.from_json(F.lit(str(reference_probs)), "array<double>")

    def compute_bin_term(count: Column, q: Column) -> Column:
        p = count / F.col(total_col)
        return F.when(count == 0, q).otherwise(
            p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q))
        )

    divergence = (
        F.aggregate(
            F.zip_with(counts, reference, compute_bin_term),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _aggregate_language_profiles(
    metrics_df: DataFrame, common_words: CommonWords
) -> list[LanguageProfile]:
    """Build profiles from summed histogram bins, collecting one row per language to the driver."""
    known_language_df = metrics_df.filter(F.col("language").isin(list(common_words)))
    bins = known_language_df.select(
        "language",
        F.posexplode(F.concat("class_counts", "word_counts")).alias("bin", "count"),
    )
    totals = (
        bins.filter("count > 0")
        .groupBy("language", "bin")
        .agg(F.sum("count").alias("count"))
    )
    by_language = totals.groupBy("language").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count")))
    )
    word_to_index = {
        word: index for index, word in enumerate(_build_vocabulary(common_words))
    }
    profiles = []
    for language, counts in sorted(by_language.collect()):
        class_counts = [counts.pop(index, 0) for index in range(len(_CHAR_CLASSES) + 1)]
        word_indices = [word_to_index[word] for word in common_words[language]]
        word_counts = [
            counts.pop(len(class_counts) + index, 0) for index in word_indices
        ]
        profiles.append(
            LanguageProfile(
                language,
                _smoothed_distribution(class_counts),
                _smoothed_distribution([*word_counts, sum(counts.values())]),
                word_indices,
            )
        )
    return profiles


def _smoothed_distribution(counts: list[int]) -> list[float]:
    return [(count + 0.01) / (sum(counts) + 0.01 * len(counts)) for count in counts]
