"""Generate synthetic training data for the randomness model when no hand-labelled secrets are available.

Negative samples are identifiers built from corpus words and programming terms. Positive samples are hashes encoded in
the alphabets commonly used for keys. This lets the model learn what non-random text looks like in the corpus languages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    right,
    sha2,
    shiftrightunsigned,
    size,
    split,
    stack,
    translate,
    unhex,
    upper,
    xxhash64,
)

from orderlake.llm.documents import select_ids_and_texts

# Words that are common in the names of variables, settings, files and web pages.
_PROGRAMMING_WORDS = """
    abstract access account action adapter add address admin amount android api application archive array async
    attribute auth background backup base binary block blog body browser buffer build button by cache callback
    category change check child class click client cloud code color column com component config connection content
    context controller copy count create current custom data database date debug default delete design device
    display document download dynamic edit element email empty enable engine error event example exception export
    factory field file filter find first flag folder for format from function get github global graph group handler
    header height helper history home html http id image import index info input interface is item java job json
    key keyboard label language layout length level library link list load local lock login manager map max media
    message method model module name network new next node null number object of offset on open option order output
    package page parent parse password path pixel policy position process product profile project property provider
    proxy public query queue read remove request resource response result row schema search security select server
    service session set settings size source start state status storage stream string style system table task test
    text thread time to token type update url user util value version view web widget width window with work write
""".split()
# Characters used in horizontal rules, table borders and placeholders.
_FILLERS = ["-", "_", "/", "+", "+-", "x", "X", "A", "0"]
# Match only standalone lowercase or capitalized words, so that fragments of secrets are not sampled as words.
_PLAIN_WORD = r"(?<![\w+/=-])[A-Za-z][a-z]{1,29}(?![\w+/=-])"
_WORDS_PER_DOCUMENT = 20
_SAMPLING_BUCKETS = 2**40


def _pick(options: Column, salt: str) -> Column:
    return options[pmod(xxhash64("draw", lit(salt)), size(options)).cast("int")]


def _identifier() -> Column:
    first, second, third = (col(name) for name in ("word", "second", "third"))
    digits = shiftrightunsigned(xxhash64("draw"), 1).cast("string")
    number = right(digits, _pick(lit([1, 2, 4, 8]), "digits"))
    separator = _pick(lit(list("_-/")), "separator")
    camel_case_suffix = concat(initcap(second), initcap(third))
    styles = [
        first,
        concat(first, second),
        concat(first, camel_case_suffix),
        concat(initcap(first), camel_case_suffix),
        concat(second, upper(left(third, lit(3))), initcap(first), number),
        concat(first, separator, second, separator, third),
        concat(initcap(second), separator, initcap(first), separator, number),
        concat(
            second,
            separator,
            number,
            separator,
            right(digits, lit(2)),
            separator,
            first,
        ),
        concat(separator, separator, first, separator, second, separator, separator),
        upper(concat_ws("_", first, second, third)),
        upper(concat_ws("_", concat(second, right(digits, lit(1))), first)),
        repeat(_pick(lit(_FILLERS), "filler"), 8),
        digits,
    ]
    return _pick(array(*styles), "style")


def _random_string() -> Column:
    hex_digest = sha2(col("draw").cast("string"), 384)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/", "")
    case_variants = [alphanumeric, lower(alphanumeric), upper(alphanumeric)]
    encodings = [
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/", "-_"),
        *case_variants,
    ]
    return left(_pick(array(*encodings), "alphabet"), lit(32))


def labelled_samples(docs: DataFrame, max_words: int = 5000) -> DataFrame:
    """Return `sample` and `is_random` rows: one per class for up to `max_words` corpus and `max_words` built-in words.

    Documents are sampled by hash, so the output is deterministic. If there is no text, only built-in words are used.
    """
    texts = select_ids_and_texts(docs)
    fraction = min(1.0, max_words / _WORDS_PER_DOCUMENT / max(texts.count(), 1))
    sampled_docs = texts.filter(
        pmod(xxhash64("doc_id", "text"), lit(_SAMPLING_BUCKETS))
        < fraction * _SAMPLING_BUCKETS
    )
    extracted_words = sampled_docs.select(
        explode(regexp_extract_all("text", lit(_PLAIN_WORD), 0)).alias("word")
    )
    corpus_words = (
        extracted_words.select(lower("word").alias("word"))
        .distinct()
        .withColumn("draw", xxhash64("word"))
    )
    vocabulary = split(lit(" ".join(_PROGRAMMING_WORDS)), " ")
    builtin_words = (
        docs.sparkSession.range(max_words)
        .toDF("draw")
        .withColumn("word", _pick(vocabulary, "word"))
    )
    sampled_words = (
        corpus_words.orderBy("draw").limit(max_words).unionByName(builtin_words)
    )
    identifier_parts = sampled_words.withColumns(
        {name: _pick(vocabulary, name) for name in ("second", "third")}
    )
    stacked_samples = stack(
        lit(2), _identifier(), lit(False), _random_string(), lit(True)
    )
    return identifier_parts.select(stacked_samples.alias("sample", "is_random"))
