"""Fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a vector of 16-bit lanes, and a fingerprint is the sum of these vectors
modulo 2^16 (Bellare and Micciancio, 1997). So the order of paragraphs does not matter, a paragraph
can be inserted or deleted without reading the rest, and a corpus is the sum of its documents.

The first lanes are uniform and settle equality; 1,024 bits rule out accidents, but not a forger.
In the others a paragraph counts +1 or -1, which makes them a sketch (Alon, Matias and Szegedy,
1996) from which the overlap of two texts can be estimated. All of it is built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from loadwright.functions.columns import bind_once
from loadwright.llm.workspace import Workspace

UNIFORM_LANES, SIGN_LANES = 64, 64
LANES = UNIFORM_LANES + SIGN_LANES
MODULUS = 1 << 16
PARAGRAPH_PATTERN = r"[^\r\n]+"


def fingerprint_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each text's `fingerprint`, an array of lanes, without a shuffle.

    A paragraph is a line that is not empty, and a repeated one counts each time. A null or empty
    text has the fingerprint of no paragraphs, all zeros. Texts of any length are read whole, equal
    texts and repeated rows get equal fingerprints, and no rows give no rows.
    """
    space = Workspace(docs, text=text_column)
    printed = space.rows.withColumn("fingerprint", fingerprint(col("text")))
    return space.result(printed, "fingerprint")


def fingerprint_groups(
    docs: DataFrame, group_column: str, text_column: str = "text"
) -> DataFrame:
    """For each group, null included, the `fingerprint` of all its texts together.

    Two copies of a corpus can be compared this way, however their rows are ordered or split. Every
    task adds up its own rows first, so a large group costs the shuffle no more than a small one.
    """
    space = Workspace(docs, group=group_column, text=text_column)
    lanes = space.rows.select("group", posexplode(fingerprint(col("text"))))
    sums = lanes.groupBy("group", "pos").agg(_wrap_lane(F.sum("col")).alias("lane"))
    in_order = sort_array(collect_list(struct("pos", "lane")))["lane"]
    return space.result(
        sums.groupBy("group").agg(in_order.alias("fingerprint")), "fingerprint"
    )


def fingerprint(text: Column) -> Column:
    """The sum of the vectors of a text's paragraphs."""
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(PARAGRAPH_PATTERN), 0)

    def summed(digests: Column) -> Column:
        def total(lane: Column, mask: int) -> Column:
            return aggregate(
                digests,
                lit(0).cast("bigint"),
                lambda so_far, digest: so_far + xxhash64(lane, digest).bitwiseAND(mask),
            )

        def value(lane: Column) -> Column:
            uniform = total(lane, MODULUS - 1)
            signs = 2 * total(lane, 1) - size(digests)
            return _wrap_lane(when(lane < UNIFORM_LANES, uniform).otherwise(signs))

        return transform(sequence(lit(0), lit(LANES - 1)), value)

    return bind_once(transform(paragraphs, lambda each: unhex(sha2(each, 256))), summed)


def insert(fingerprinted: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of `text` are added."""
    return zip_with(
        fingerprinted, fingerprint(text), lambda old, new: _wrap_lane(old + new)
    )


def delete(fingerprinted: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of `text` are taken out."""
    return zip_with(
        fingerprinted, fingerprint(text), lambda old, gone: _wrap_lane(old - gone)
    )


def estimate_similarity(one: Column, other: Column) -> Column:
    """An estimate of the share of paragraphs that two texts have in common, good to about 0.12.

    It is Dice's coefficient, kept between 0 and 1, and exactly 1 for equal fingerprints.
    """

    def product(left: Column, right: Column) -> Column:
        signs = [
            F.slice(lanes, UNIFORM_LANES + 1, SIGN_LANES) for lanes in (left, right)
        ]
        products = zip_with(*signs, lambda a, b: _to_signed(a) * _to_signed(b))
        return aggregate(products, lit(0.0), lambda so_far, each: so_far + each)

    dice = try_divide(
        2 * product(one, other), product(one, one) + product(other, other)
    )
    return when(one == other, 1.0).otherwise(greatest(dice, lit(0.0)))


def fingerprint_to_hex(fingerprinted: Column) -> Column:
    """A fingerprint as text, with four lower-case hex digits per lane."""
    digits = transform(fingerprinted, lambda lane: lpad(F.hex(lane), 4, "0"))
    return lower(array_join(digits, ""))


def _wrap_lane(lane: Column) -> Column:
    return pmod(lane, lit(MODULUS)).cast("int")


def _to_signed(lane: Column) -> Column:
    return (lane + MODULUS // 2) % MODULUS - MODULUS // 2
