"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.arrays import let
from heatgrade.llm.arrays import literal_array, positions
from heatgrade.llm.corpus import sample_by_hash
from heatgrade.operators.joins import union_all

# Characters used in keys and identifiers. Symbol 0 marks the start or an out-of-vocabulary character.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_VOCAB_SIZE = len(ALPHABET) + 1
_PSEUDOCOUNT = 0.5
_ASCII_SIZE = 128

# Strings of this length or longer share one length bucket.
_LONG_STRING_LENGTH = 20

SAMPLED_DOCUMENTS = 2_000
SAMPLES_PER_DOCUMENT = 10
GENERATED_SAMPLES = 20_000

# Typical key lengths, in characters.
KEY_LENGTHS = [
    12,
    14,
    15,
    16,
    16,
    17,
    18,
    19,
    20,
    22,
    24,
    32,
    32,
    32,
    36,
    40,
    40,
    44,
    64,
    64,
]

# Words commonly used in source code identifiers.
PROGRAM_WORDS = """
    abstract access account adapter add address after all application array async attribute
    backup base before block body buffer build button by cache callback change check child class
    click client close column config connection context controller copy count create current data
    database debug default delete description dialog document download element empty enable engine
    error event exception execute export factory field file filter find first flag for format from
    function get global graph group handler hash header height helper http image import index info
    input instance invalid item java job json key label layout length library link list load local
    lock log manager map max message method min model module name network new next node null number
    object offset open option output package page parameter parse path player point policy process
    project property provider public query queue read record remove request resource response
    result row runtime save schema search security server service session set settings size source
    start state status stream string style switch system table task temp test text thread timeout
    to type unknown update user utils value version view visible widget width window with worker
    write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary strings.

    `log_ratios` holds, for each symbol pair, log P(current | previous) under the random model minus
    the same under the ordinary model. `length_ratios` holds the log ratio for each length, relative
    to a long string. Short strings are mostly ordinary, so they need stronger character evidence.
    """

    log_ratios: tuple[float, ...]
    length_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples_df: DataFrame) -> "RandomnessModel":
        """Fit the model from transition counts over `sample` and `is_random`, skipping nulls.

        With no samples, the model gives every string a log ratio of 0.
        """
        prev_symbol = F.coalesce(F.get("symbols", F.col("place") - 1), F.lit(0))
        counts_df = (
            samples_df.select(
                "is_random", _encode_symbols(F.col("sample")).alias("symbols")
            )
            .select("*", F.posexplode("symbols").alias("place", "symbol"))
            .groupBy("is_random", prev_symbol.alias("before"), "symbol")
            .count()
        )
        transition_counts = Counter()
        context_counts = Counter()
        for is_random, previous, current, count in counts_df.collect():
            transition_counts[is_random, previous, current] = count
            context_counts[is_random, previous] += count

        def transition_prob(is_random: bool, previous: int, current: int) -> float:
            smoothed_count = (
                transition_counts[is_random, previous, current] + _PSEUDOCOUNT
            )
            return smoothed_count / (
                context_counts[is_random, previous] + _PSEUDOCOUNT * _VOCAB_SIZE
            )

        transitions = (divmod(index, _VOCAB_SIZE) for index in range(_VOCAB_SIZE**2))
        ratios = (
            transition_prob(True, *pair) / transition_prob(False, *pair)
            for pair in transitions
        )
        return cls(
            tuple(round(math.log(ratio), 3) for ratio in ratios),
            _compute_length_ratios(samples_df),
        )

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return the random-versus-ordinary log-likelihood ratio of the transitions, in nats."""
        symbols = [ALPHABET.find(chr(code)) + 1 for code in range(_ASCII_SIZE)]
        ascii_ratios = np.reshape(self.log_ratios, (_VOCAB_SIZE, _VOCAB_SIZE))[symbols][
            :, symbols
        ]
        lookup = literal_array(ascii_ratios.ravel().tolist(), "double")

        def sum_log_ratios(codes: Column) -> Column:
            def add_transition(acc: Column, i: Column) -> Column:
                return (
                    acc
                    + lookup[F.zeroifnull(F.get(codes, i - 1)) * _ASCII_SIZE + codes[i]]
                )

            return F.aggregate(positions(F.length(value)), F.lit(0.0), add_transition)

        codes = F.transform(
            F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(_ASCII_SIZE - 1))
        )
        return let(codes, sum_log_ratios)

    def evidence(self, value: Column) -> Column:
        """Return `log_likelihood_ratio` plus the length's log ratio; negative means ordinary."""
        length_lookup = literal_array(self.length_ratios, "double")
        return (
            self.log_likelihood_ratio(value)
            + length_lookup[F.least(F.length(value), F.lit(_LONG_STRING_LENGTH))]
        )

    def shortest_reaching(self, threshold: float) -> int:
        """Return a lower bound on the length of any string whose evidence reaches `threshold`."""
        ratios = np.reshape(self.log_ratios, (_VOCAB_SIZE, _VOCAB_SIZE))
        best_scores = ratios[0, 1:]
        for length in range(1, _LONG_STRING_LENGTH):
            if round(best_scores.max() + self.length_ratios[length], 3) >= threshold:
                return length
            best_scores = (best_scores[:, None] + ratios[1:, 1:]).max(axis=0)
        return _LONG_STRING_LENGTH


def bootstrap_samples(
    docs_df: DataFrame, max_documents: int = SAMPLED_DOCUMENTS
) -> DataFrame:
    """Generate synthetic labelled samples for a corpus with no manual labels.

    Random samples are hash digests in typical key encodings and lengths. Ordinary samples are
    numbers, words and identifiers built from `PROGRAM_WORDS` and from the words of at most
    `max_documents` documents, so that the corpus's own languages are not classified as random.
    """
    seeds_df = docs_df.sparkSession.range(GENERATED_SAMPLES).select(
        F.xxhash64("id").alias("draw")
    )
    sampled_ids_df = F.broadcast(
        sample_by_hash(docs_df.select("doc_id"), max_documents)
    )
    corpus_seeds = F.array(
        *(F.xxhash64("doc_id", F.lit(n)) for n in range(SAMPLES_PER_DOCUMENT))
    )
    corpus_words_df = (
        docs_df.join(sampled_ids_df, "doc_id", "left_semi")
        .select(
            "doc_id", F.regexp_extract_all("text", F.lit("[A-Za-z]+"), 0).alias("words")
        )
        .select(
            "words", F.explode(F.when(F.size("words") > 0, corpus_seeds)).alias("draw")
        )
    )
    program_words_df = seeds_df.withColumn(
        "words", F.split(F.lit(" ".join(PROGRAM_WORDS)), " ")
    )
    ordinary_sample = F.explode(F.array(_random_identifier(), _random_word_or_number()))
    ordinary_df = union_all([corpus_words_df, program_words_df]).select(
        ordinary_sample, F.lit(False)
    )
    return ordinary_df.union(seeds_df.select(_random_string(), F.lit(True))).toDF(
        "sample", "is_random"
    )


def _compute_length_ratios(samples_df: DataFrame) -> tuple[float, ...]:
    counts = np.full((2, _LONG_STRING_LENGTH + 1), _PSEUDOCOUNT)
    grouped = samples_df.dropna().groupBy(
        "is_random", F.least(F.length("sample"), F.lit(_LONG_STRING_LENGTH))
    )
    for is_random, length, count in grouped.count().collect():
        counts[int(is_random), length] += count
    ratios = np.log(counts[1] / counts[0])
    return tuple((ratios - ratios[_LONG_STRING_LENGTH]).round(3).tolist())


def _encode_symbols(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _random_int(salt: str, upper_bound: int | Column) -> Column:
    """Return an integer in [0, `upper_bound`), seeded by the row's `draw` and independent per salt."""
    return F.pmod(F.xxhash64("draw", F.lit(salt)), upper_bound).cast("int")


def _random_choice(salt: str, options: list[Column]) -> Column:
    return F.elt(_random_int(salt, len(options)) + 1, *options)


def _random_string() -> Column:
    hex_digest = F.sha2(F.col("draw").cast("string"), 256)
    base64_digest = F.base64(F.unhex(hex_digest))
    alphanumeric = F.regexp_replace(base64_digest, "[+/=]", "")
    url_safe = F.translate(base64_digest, "+/=", "-_")
    case_variants = [F.upper(hex_digest), F.upper(alphanumeric), F.lower(alphanumeric)]
    encoded = _random_choice(
        "encoding", [hex_digest, base64_digest, url_safe, alphanumeric, *case_variants]
    )
    return F.left(encoded, F.lit(KEY_LENGTHS)[_random_int("length", len(KEY_LENGTHS))])


def _random_word_or_number() -> Column:
    word = F.col("words")[_random_int("word", F.size("words"))]
    digit_groups = [_random_int(f"digits {n}", 10_000).cast("string") for n in range(4)]
    numbers = [
        digit_groups[0],
        F.concat(*digit_groups),
        *(F.concat_ws(sep, *digit_groups[:3]) for sep in "-/"),
    ]
    prefix = F.substring(F.lit("+-/_"), _random_int("sign", 40) + 1, 1)
    return F.concat(prefix, _random_choice("kind", [*numbers, *[word] * 12]))


def _random_identifier() -> Column:
    words = [
        F.lower(F.col("words")[_random_int(f"word {n}", F.size("words"))])
        for n in range(3)
    ]
    capitalised = [F.initcap(word) for word in words]
    name = _random_choice(
        "style",
        [
            F.concat(words[0], *capitalised[1:]),
            F.concat(*capitalised),
            F.upper(F.concat_ws("_", *words)),
            *(F.concat_ws(separator, *words) for separator in ("", "_", "-", "/")),
        ],
    )
    number = _random_int("number", 3000).cast("string")
    separator = F.substring(F.lit("_-/="), _random_int("separator", 4) + 1, 1)
    padding = F.repeat(
        F.substring(F.lit(ALPHABET), _random_int("filler", len(ALPHABET)) + 1, 1), 8
    )
    suffixes = [number, F.concat(separator, number), padding, *[F.lit("")] * 7]
    return F.concat(name, _random_choice("ending", suffixes))
