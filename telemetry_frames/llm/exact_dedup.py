"""Exact text deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. Equal blocks get the
same integer name, different blocks different ones. Then adjacent names are
paired and the pairs are named in the same way, until each text has one name.
Two texts with the same number of blocks are equal exactly when their last
names are equal, so no text is ever compared as a whole and none is trusted to
a hash.

Names come from sorting: blocks are ordered by a 63-bit bucket and, inside a
bucket, by content. The first block of a bucket is named after the bucket;
any further one gets a negative number, its place among all such blocks. Names
thus depend on the data alone, so a lost task recomputes the same ones. Chance
puts about n * n / 2^64 blocks in a bucket already taken (a few dozen for 100 TB
of text); only those reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.groups import with_group_values
from telemetry_frames.storage import materialize

BLOCK_BYTES = 4096


def _bucket(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - bits)


def _naming(keys: DataFrame, bits: int):
    """Function from a key column to its integer name; ``keys`` holds one array of binary keys per row."""
    shared = (keys.select(F.explode("keys").alias("key"))
              .groupBy(_bucket(F.col("key"), bits).alias("bucket"))
              .agg(F.sort_array(F.collect_set("key")).alias("keys"))
              .where(F.size("keys") > 1)
              .select("bucket", F.explode(F.slice("keys", 2, 2**31 - 1)).alias("key"))
              .collect())
    further = [bytes(r.key) for r in sorted(shared, key=lambda r: (r.bucket, bytes(r.key)))]
    if not further:
        return lambda key: _bucket(key, bits)
    names = F.create_map(*[F.lit(x) for i, key in enumerate(further) for x in (key, -1 - i)])
    return lambda key: F.coalesce(F.try_element_at(names, key), _bucket(key, bits))


def text_identity(docs: DataFrame, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",),
                  block_bytes: int = BLOCK_BYTES, bucket_bits: int = 63) -> DataFrame:
    """The ``carry`` columns of every row with ``identity``, equal exactly for equal texts.

    ``identity`` is a struct of the number of blocks and the last name. Null
    texts count as empty. Rows are told apart by nothing but their text, so
    null or repeated ids, repeated rows and further columns do no harm.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    last = F.greatest(F.ceil(F.octet_length(data) / block_bytes).cast("int"), F.lit(1)) - 1
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))
    name = _naming(docs.select(blocks.alias("keys")), bucket_bits)
    carried = F.struct(*carry).alias("carried")
    names = materialize(docs.select(carried, (last + 1).alias("blocks"), F.transform(blocks, name).alias("names")))
    longest = names.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        n = F.size("names")
        # An odd last name is paired with nothing; texts already down to one name keep it.
        pairs = F.transform(F.sequence(F.lit(0), n - 1, F.lit(2)), lambda i: F.concat_ws(
            ",", F.get("names", i).cast("string"), F.get("names", i + 1).cast("string")).cast("binary"))
        paired = names.withColumn("keys", F.when(n > 1, pairs))
        name = _naming(paired, bucket_bits)
        names = materialize(paired.select("carried", "blocks", F.when(n > 1, F.transform("keys", name))
                                          .otherwise(F.col("names")).alias("names")))
        longest = -(-longest // 2)
    return names.select("carried.*", F.struct("blocks", F.get("names", F.lit(0)).alias("name")).alias("identity"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (),
                     block_bytes: int = BLOCK_BYTES, bucket_bits: int = 63) -> DataFrame:
    """One row per document: its id, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays. Rows with a null id stay
    only in a group without any other id. Repeated rows of the id that stays
    all count as kept. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct(id_col, *carry).alias("row"), F.col(text_col).alias("text"))
    named = text_identity(rows, "text", ("id", "row"), block_bytes, bucket_bits)
    grouped = with_group_values(named, ["identity"], F.xxhash64("id"), keep_id=(F.max, "id"), group_size=(F.sum, F.lit(1)))
    return grouped.select("row.*", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
