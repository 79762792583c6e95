"""Finding benchmark items in a corpus, also where their numbers, names or units were changed.

Texts become *templates*: lower-cased tokens without punctuation, with a typed placeholder in each
*slot* that held a number, a name or a unit. Windows of the documents' templates are hash-joined with
the benchmark's. The windows that align one item at one place of a document are then checked together:
a value that the item repeats must have been replaced by one value throughout.

Two screens, neither of which loses a passage, keep the join small. A Bloom filter of the benchmark's
windows discards nearly all others where they are read. And a document meets single items only if it
has enough matching windows for a passage, so a stock phrase does not pair its documents with its items.
Everything is written in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    get,
    initcap,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bronzemill.llm.expressions import (
    let,
    extract_matches,
    positions_covered,
    row_key,
    text_or_empty,
)
from bronzemill.llm.frames import checkpoint_to_storage, aggregate_by_key, enrich_by_key

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN = r"\p{L}[\p{L}\p{M}]*|[0-9]+(?:[.,][0-9]+)*+|[\p{Sc}°]|(?<=[0-9])%"
# English words for numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money: English words, which also take an s, and symbols.
_UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year cent dollar euro degree
""".split()
_UNIT_SYMBOLS = "inch inches foot feet percent mm cm km ft mg kg oz lb lbs ml ms hr hrs mph kph % ° $ € £ ¥".split()
# These are units only after a number.
_UNIT_LETTERS = "m g l s h".split()
# English words that are capitalised because they open a sentence, not because they are names.
_SENTENCE_OPENERS = """
    the an this that these those there it he she they we you his her their its each every all some
    if when while after before then and but or so as at by for from in of on to with
    how what which who where why is are was were do does did can will find calculate compute
""".split()

_MIN_FIXED_SHARE = 0.25
_BYTES_PER_WINDOW = 100
_BYTES_PER_SLOT = 50
_BYTES_PER_FILTER_WORD = 48
_FILTER_BITS_PER_WINDOW = 4


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_overlap: int = 13,
    min_item_tokens: int = 5,
    min_consistency: float = 0.8,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Mark the documents that hold a passage of ``benchmark``, a table of ``item_id`` and ``text``.

    A passage counts if aligned windows of ``window`` tokens cover ``min_overlap`` tokens, or all of
    a shorter item, and its slots are consistent: the item's distinct values are at least
    ``min_consistency`` of the distinct substitutions. Two names must not have become one either.
    A window that is almost all slots must match with its values. Case, spacing and punctuation do
    not hide a copy. The Bloom filter is sized to fit ``max_broadcast_bytes``. The benchmark's windows
    are broadcast too if they fit; otherwise the windows that pass the filter are shuffled to them.

    Adds ``contaminated``, ``item_ids`` (sorted), ``overlap_tokens`` (of the longest passage) and
    ``reparameterised`` (some passage has other values than its item).

    Null and empty texts are clean, and long ones are searched whole. An item of fewer than
    ``min_item_tokens`` tokens is too common to be evidence and matches nothing; one with a null id
    counts but is not listed. Each row is judged by its own text, so ids may be null or repeated.
    No documents give no rows, no items leave all clean, and the added columns replace any of the same name.
    """
    if not 1 <= min_item_tokens <= window <= min_overlap:
        raise ValueError("1 <= min_item_tokens <= window <= min_overlap must hold")
    index = checkpoint_to_storage(
        _build_benchmark_windows(benchmark, window, min_item_tokens)
    )
    text_bytes = octet_length(
        concat_ws("", col("item_id").cast("string"), "slots.value")
    )
    row_bytes = _BYTES_PER_WINDOW + _BYTES_PER_SLOT * size("slots") + text_bytes
    widths, n_windows, n_bytes = index.agg(
        collect_set("width"), count("*"), zeroifnull(F.sum(row_bytes))
    ).first()
    n_filter_words = max(
        1, min(n_windows, max_broadcast_bytes // _BYTES_PER_FILTER_WORD)
    )

    templates = _with_template(
        docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    )
    windows = _explode_windows(
        templates.withColumn("width", explode(lit(sorted(widths) or [window])))
    )
    likely = _bloom_filter_windows(
        windows.drop("tokens", "template"), index, n_filter_words
    )

    needed = least("item_tokens", lit(min_overlap))
    signatures = aggregate_by_key(index, "signature", F.min(needed).alias("needed"))
    if n_bytes <= max_broadcast_bytes:
        index = broadcast(index)
        signatures = broadcast(signatures)
    matches = likely.withColumn("signature", _window_signature()).join(
        signatures, "signature"
    )
    hits = _filter_by_min_coverage(matches).join(index, "signature")
    passages = _aggregate_passages(hits).where(
        (col("overlap") >= needed) & _is_consistent(min_consistency)
    )
    changed = exists("substitutions", lambda swap: swap["value"] != swap["found"])
    findings = passages.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
        bool_or(changed).alias("changed"),
    )

    def columns(found: Column) -> dict[str, Column]:
        return {
            "contaminated": found["overlap"].isNotNull(),
            "item_ids": coalesce(found["item_ids"], array()),
            "overlap_tokens": zeroifnull(found["overlap"]),
            "reparameterised": coalesce(found["changed"], lit(False)),
        }

    return enrich_by_key(docs, row_key(), findings, columns)


def tokenize(text: Column) -> Column:
    """The words, numbers and unit signs of a text, as written."""
    return extract_matches(text, _TOKEN)


def build_template(tokens: Column) -> Column:
    """Tokens in lower case, with placeholders for numbers, units and capitalised names."""
    units = [*_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS), *_UNIT_SYMBOLS]

    def is_numeral(token: Column) -> Column:
        return (token >= "0") & (token < ":")

    def canonical(token: Column, i: Column) -> Column:
        return let(
            lower(token),
            lambda word: when(is_numeral(word) | word.isin(_NUMBER_WORDS), NUMBER)
            .when(
                word.isin(units)
                | (is_numeral(get(tokens, i - 1)) & word.isin(_UNIT_LETTERS)),
                UNIT,
            )
            .when(
                (word != token)
                & ~word.isin(_SENTENCE_OPENERS)
                & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"),
                NAME,
            )
            .otherwise(word),
        )

    return transform(tokens, canonical)


def _is_placeholder(part: Column) -> Column:
    return part.isin(NUMBER, NAME, UNIT)


def _with_template(texts: DataFrame) -> DataFrame:
    tokenised = texts.withColumn("tokens", tokenize(col("text"))).drop("text")
    return tokenised.withColumn("template", build_template(col("tokens")))


def _explode_windows(templates: DataFrame) -> DataFrame:
    """A row for each window of ``width``: its template ``parts``, their hash ``shape``, and its ``values``."""
    last_start = size("tokens") - col("width") + 1
    starts = when(last_start > 0, sequence(lit(1), last_start))
    parts = F.slice("template", "start", "width")
    columns = {
        "parts": parts,
        "shape": xxhash64(parts),
        "values": F.slice("tokens", "start", "width"),
    }
    return templates.withColumn("start", explode(starts)).withColumns(columns)


def _window_signature() -> Column:
    """The hash on which windows must agree: of the template, or of the values if little else is there."""
    n_fixed = size(F.filter("parts", lambda part: ~_is_placeholder(part)))
    literal = xxhash64("shape", lower(array_join("values", " ")))
    return when(n_fixed > _MIN_FIXED_SHARE * size("parts"), col("shape")).otherwise(
        literal
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    """The windows of each item, as written and in lower and title case, where names look like words."""
    spellings = explode(
        array(text_or_empty(), lower(text_or_empty()), initcap(text_or_empty()))
    )
    items = (
        benchmark.select("item_id", spellings.alias("text"))
        .distinct()
        .withColumn("spelling", xxhash64("text"))
    )
    sized = _with_template(items).withColumn("item_tokens", size("tokens"))
    usable = sized.where(col("item_tokens") >= min_item_tokens)

    def slot(kind: Column, i: Column) -> Column:
        return struct(
            i.alias("place"), kind.alias("kind"), lower(col("values")[i]).alias("value")
        )

    return _explode_windows(
        usable.withColumn("width", least("item_tokens", lit(window)))
    ).select(
        "item_id",
        "spelling",
        "item_tokens",
        "width",
        "shape",
        col("start").alias("item_start"),
        _window_signature().alias("signature"),
        F.filter(
            transform("parts", slot), lambda entry: _is_placeholder(entry["kind"])
        ).alias("slots"),
    )


def _bloom_filter_windows(
    windows: DataFrame, index: DataFrame, n_words: int
) -> DataFrame:
    """The windows whose shape the index has, and a few others, without a shuffle.

    The Bloom filter is a table of at most ``n_words`` 64-bit words. A shape sets all its bits in one of them.
    """
    word = pmod("shape", lit(n_words))
    mask = lit(0).cast("long")
    for probe in range(1, _FILTER_BITS_PER_WINDOW + 1):
        place = shiftrightunsigned("shape", 64 - 6 * probe).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), place))
    words = index.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    is_set = (word == col("word")) & (mask.bitwiseAND(bitwise_not("bits")) == 0)
    return windows.join(broadcast(words), is_set, "left_semi")


def _filter_by_min_coverage(matches: DataFrame) -> DataFrame:
    """A document's matching windows of one width, if they cover as many tokens as any of their items needs."""
    by_document = matches.groupBy("key", "width").agg(
        F.min("needed").alias("needed"),
        collect_set(struct("start", "values", "signature")).alias("windows"),
    )
    covered = positions_covered(col("windows.start"), col("width"))
    return by_document.where(covered >= col("needed")).select("key", inline("windows"))


def _aggregate_passages(hits: DataFrame) -> DataFrame:
    """Gather the windows of one alignment. There are at most as many as the item has tokens."""

    def substitution(slot: Column) -> Column:
        return slot.withField("found", lower(col("values")[slot["place"]])).dropFields(
            "place"
        )

    shift = (col("start") - col("item_start")).alias("shift")
    return (
        hits.groupBy("key", "item_id", "spelling", "item_tokens", "width", shift)
        .agg(
            collect_set("item_start").alias("starts"),
            array_distinct(
                flatten(collect_set(transform("slots", substitution)))
            ).alias("substitutions"),
        )
        .withColumn("overlap", positions_covered(col("starts"), col("width")))
    )


def _is_consistent(min_consistency: float) -> Column:
    def n_distinct(*fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    "substitutions", lambda swap: concat(*(swap[f] for f in fields))
                )
            )
        )

    def outcome(swap: Column) -> Column:
        """Different numbers or units may become equal, but different people may not."""
        return concat_ws(
            " ", swap["kind"], swap["found"], when(swap["kind"] != NAME, swap["value"])
        )

    n_outcomes = size(array_distinct(transform("substitutions", outcome)))
    return least(n_distinct("kind", "value"), n_outcomes) >= min_consistency * size(
        "substitutions"
    )
