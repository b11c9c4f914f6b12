"""How fingerprints respond to edits on a given corpus, as a guide to the likeness from which texts count as related.

Each document is compared with an edited copy of itself and with an unrelated document. A useful threshold lies between
the two likenesses. Like the fingerprints, this needs built-in functions alone.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    desc,
    explode_outer,
    floor,
    get,
    lead,
    left,
    length,
    lit,
    sha2,
    split,
    when,
)

from commensa.llm.documents import text_or_empty
from commensa.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    format_fingerprint,
    signature_similarity,
)
from commensa.scaling.tasks import hash_bucket
from commensa.schemas import require_columns

BLOCK_DOCUMENTS = 50
MAX_BLOCKS = 65_535
MIN_DOC_ID = -(2**63)


def compare_with_edits(
    docs: DataFrame, block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Fingerprint each row and a copy whose last third is the start of the next document, and compare all three.

    The result is ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``; other
    columns are ignored. The next document has the next lower id, and the highest follows the lowest. A null id is the
    lowest, and rows of one id follow each other by their text.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    in_block = Window.partitionBy("block").orderBy("is_guest", desc("place"), "text")
    paired = (
        add_fingerprints(_assign_range_blocks(docs, block_documents))
        .withColumns(
            {
                f"next_{name}": lead(name).over(in_block)
                for name in ("text", "signature")
            }
        )
        .filter(~col("is_guest"))
        .withColumn("n_chars", length("text"))
    )
    third = floor(col("n_chars") / 3).cast("int")
    edited = paired.withColumn(
        "edited", concat(left("text", col("n_chars") - third), left("next_text", third))
    )
    return edited.withColumn(
        "edited_signature", OrderMinHash().signature("edited")
    ).select(
        "doc_id",
        col("n_chars").cast("long"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        format_fingerprint("edited_signature").alias("edited_fingerprint"),
        signature_similarity("signature", "edited_signature").alias("near_edited"),
        signature_similarity("signature", "next_signature").alias("near_next"),
    )


def _assign_range_blocks(docs: DataFrame, block_documents: int) -> DataFrame:
    """Deal the documents into ranges of ids; the highest of each range is also a guest of the range above it.

    The ranges end at a few ids drawn as splitters. So all texts are shuffled once and joined with nothing.
    """
    place = coalesce(col("doc_id").cast("long"), lit(MIN_DOC_ID)).alias("place")
    docs = docs.select("doc_id", place, text_or_empty().alias("text"))
    highest, n_docs = docs.agg(F.max("place"), F.count("*")).first()
    spacing = max(block_documents, math.ceil(2 * n_docs / MAX_BLOCKS))
    drawn = (
        docs.filter(hash_bucket(spacing, "place") == 0)
        .select("place")
        .distinct()
        .orderBy(F.hash("place"))
    )
    ids = sorted({highest or 0, *(row["place"] for row in drawn.take(MAX_BLOCKS))})
    tops = split(lit(" ".join(map(str, ids))), " ").cast("array<long>")

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(tops, count + stride - 1) < col("place"), count + stride
        ).otherwise(count)

    strides = lit([2**power for power in reversed(range(len(ids).bit_length()))])
    is_top = get(tops, col("home")) == col("place")
    return (
        docs.withColumn("home", aggregate(strides, lit(0), advance))
        .withColumn(
            "is_guest",
            explode_outer(when(is_top, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn("block", (col("home") + col("is_guest").cast("int")) % len(ids))
        .drop("home")
        .repartition("block")
    )
