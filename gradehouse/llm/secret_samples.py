"""Synthetic training samples for the secret scanner, for corpora without labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.frames import bounded_sample, null_to_empty

# Words commonly used in source code identifiers.
CODE_WORDS = """
    abstract access account add address application array async auth base batch buffer build builder
    by cache callback check class client column config connection content context controller count
    create current data database default delete description document element error event exception
    factory field file filter find first format from function get global group handler header http
    id image index information input instance interface internal is item job json key last length
    list load local manager map max message method model module name network next number object of
    option output package page parse path process project property provider public query queue read
    request resource response result row schema search security service session set size source
    start state status stream string system table task test thread time to type update user util
    validate value version view window with worker write zone
"""

# Matches up to three consecutive alphabetic words.
PHRASE_PATTERN = r"\b[A-Za-z][a-z]{1,23}(?: [a-z]{2,24}){0,2}\b"

PHRASES_PER_TEXT = 50


def generate_labelled_samples(
    docs: DataFrame, *, text_col: str = "text", max_samples: int = 30_000
) -> DataFrame:
    """Deterministically generate up to ``max_samples`` rows of ``value`` and ``is_secret``.

    A third are random strings in common encodings, and a third are identifiers built from
    ``CODE_WORDS``. Up to a third are identifiers built from corpus phrases, so that words in the
    corpus's languages are not flagged as secrets.
    """
    samples_per_source = max_samples // 3
    seeds = docs.sparkSession.range(samples_per_source)
    seed = F.col("id").cast("string")

    texts = docs.select(null_to_empty(text_col).alias("text"))
    sampled = bounded_sample(texts, max(samples_per_source // PHRASES_PER_TEXT, 1))
    matches = sampled.select(
        F.explode(F.regexp_extract_all("text", F.lit(PHRASE_PATTERN), 0)).alias("words")
    )
    corpus_phrases = matches.orderBy(F.xxhash64("words")).limit(samples_per_source)

    vocabulary = F.split(F.lit(" ".join(CODE_WORDS.split())), " ")
    hashes = [F.hash(seed, F.lit(position)) for position in range(3)]
    words = [
        F.get(vocabulary, F.pmod(hash_value, F.size(vocabulary)))
        for hash_value in hashes
    ]
    phrases = corpus_phrases.union(seeds.select(F.concat_ws(" ", *words)))

    augmented = phrases.select(_with_numbers(F.col("words")).alias("phrase"))
    negatives = augmented.select(_format_identifier(F.col("phrase")), F.lit(False))
    positives = seeds.select(_random_string(seed), F.lit(True))
    return positives.union(negatives).toDF("value", "is_secret")


def _choose_by_hash(choices: Sequence[Column], *seed_cols: Column) -> Column:
    return F.elt(
        F.pmod(F.xxhash64(*seed_cols), F.lit(len(choices))).cast("int") + 1, *choices
    )


def _with_numbers(phrase: Column) -> Column:
    """Add a number, year or date to about one in five phrases."""
    phrase_hash = F.hash(phrase)
    date = F.date_from_unix_date(F.pmod(phrase_hash, F.lit(22_000)))
    variants = [
        F.concat_ws(" ", phrase, F.pmod(phrase_hash, F.lit(300))),
        F.concat_ws(" ", F.year(date), phrase),
        F.concat_ws(" ", phrase, F.date_format(date, "yyyy MM dd")),
    ]
    return _choose_by_hash([phrase] * 12 + variants, phrase, F.lit("numbers"))


def _format_identifier(phrase: Column) -> Column:
    """Format a phrase in a common identifier or path style, chosen by hash."""
    pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
    variants = [
        pascal_case,
        F.concat(
            F.lower(F.substring(pascal_case, 1, 1)), F.substr(pascal_case, F.lit(2))
        ),
        F.upper(F.translate(phrase, " ", "_")),
        *(F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
    ]
    return _choose_by_hash(variants, phrase, F.lit("spelling"))


def _random_string(seed: Column) -> Column:
    """Return 16 to 40 characters of the seed's digest in hex, base64, base62 or base36."""
    hex_digest = F.sha2(seed, 384)
    base64_digest = F.base64(F.unhex(hex_digest))
    base62_digest = F.translate(base64_digest, "+/", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64_digest,
        F.translate(base64_digest, "+/", "-_"),
        base62_digest,
        F.lower(base62_digest),
        F.upper(base62_digest),
    ]
    return F.left(
        _choose_by_hash(encodings, seed), 16 + F.pmod(F.hash(seed), F.lit(25))
    )
