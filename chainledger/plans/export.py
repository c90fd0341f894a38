"""Row-level sales export of one NFT contract over a block range, in one pass or range by range.

The export reconciles curated mainnet trades with sales decoded from batch-offer logs, prices
the decoded sales from the WETH minute price, and formats addresses and ids as text. Every
filter is on the contract and the block range, so the scans only read the blocks asked for.
"""

from __future__ import annotations

import re
import uuid

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig, addr
from chainledger.functions.columns import hex_text
from chainledger.operators import sales as S
from chainledger.sources.tables import Tables

EXPORT_COLUMNS = ["block_number", "block_time", "tx_hash", "evt_index", "contract_address", "token_id", "buyer",
                  "seller", "number_of_items", "amount_original", "amount_usd", "currency_contract", "currency_symbol"]

_ADDRESS = re.compile(r"^(0x)?[0-9a-fA-F]{40}$")


def validate_request(contract, from_block, to_block) -> tuple[bytes, int, int]:
    """Check the contract address and block bounds before anything is read."""
    if isinstance(contract, (bytes, bytearray)):
        if len(contract) != 20:
            raise ValueError("contract must be 20 bytes")
        c = bytes(contract)
    else:
        if not isinstance(contract, str) or not _ADDRESS.match(contract.strip()):
            raise ValueError(f"not a contract address: {contract!r}")
        c = addr(contract)
    for name, b in (("from_block", from_block), ("to_block", to_block)):
        if isinstance(b, bool) or not isinstance(b, int) or b < 0:
            raise ValueError(f"{name} must be a non-negative integer")
    if from_block > to_block:
        raise ValueError("from_block is after to_block")
    return c, from_block, to_block


_LIMB = "CAST(18446744073709551616 AS DECIMAL(38,0))"  # 2^64
_GROUP = "CAST(1000000000000000000 AS DECIMAL(38,0))"  # 10^18


def _division_pass(limbs: str) -> str:
    """One pass of long division of a limb array by 10^18: a struct of quotient limbs `q` and remainder `r`."""
    cur = f"(s.r * {_LIMB} + x)"
    step = (f"named_struct('r', CAST({cur} - FLOOR({cur} / {_GROUP}) * {_GROUP} AS DECIMAL(38,0)), "
            f"'q', concat(s.q, array(CAST(FLOOR({cur} / {_GROUP}) AS DECIMAL(38,0)))))")
    zero = "named_struct('r', CAST(0 AS DECIMAL(38,0)), 'q', CAST(array() AS ARRAY<DECIMAL(38,0)>))"
    return f"aggregate({limbs}, {zero}, (s, x) -> {step})"


def _decimal_text_parts(word: Column) -> tuple[Column, Column]:
    """The text expression (over a `_limbs` column) and the limbs of a 32-byte big-endian word.

    The text is computed in one JVM-side expression.

    The word is four 64-bit limbs; five passes of long division by 10^18 (exact in
    decimal(38,0), since remainder * 2^64 + limb < 10^38) yield 18-digit groups from the
    least significant up. Higher-order functions (`aggregate`) run the passes, so the plan
    stays one projection.
    """
    limbs = F.array(*[F.conv(F.hex(F.substring(word, 8 * i + 1, 8)), 16, 10).cast("decimal(38,0)")
                      for i in range(4)])
    passes = F.expr(
        "aggregate(sequence(1, 5), named_struct('l', _limbs, 'd', ''), (acc, k) -> named_struct("
        f"'l', {_division_pass('acc.l')}.q, "
        f"'d', concat(lpad(CAST({_division_pass('acc.l')}.r AS STRING), 18, '0'), acc.d))).d")
    digits = F.regexp_replace(passes, "^0+(?=.)", "")
    return F.when(word.isNotNull(), digits), limbs


def with_word_decimal_text(df: DataFrame, word_col: str, out_col: str) -> DataFrame:
    """Add `out_col`, the unsigned decimal text of the 32-byte word in `word_col`."""
    text, limbs = _decimal_text_parts(F.col(word_col))
    return df.withColumn("_limbs", limbs).withColumn(out_col, text).drop("_limbs")


def sales_export(t: Tables, cfg: LedgerConfig, contract, from_block: int, to_block: int) -> DataFrame:
    """Mainnet sales of `contract` with from_block <= block_number <= to_block, sorted by block, hash, index."""
    c, lo, hi = validate_request(contract, from_block, to_block)
    blocks = (lo, hi)
    curated = t.nft_trades.where((F.col("blockchain") == "ethereum") & (F.col("nft_contract_address") == F.lit(c))
                                 & F.col("block_number").between(lo, hi))
    offer_logs = S.batch_offer_logs(t.logs, cfg, [c], blocks)
    offered = offer_logs.select("tx_hash").distinct()
    curated = curated.join(offered, "tx_hash", "left_anti").select(
        "block_number", "block_time", "tx_hash", "nft_contract_address", "token_id", "buyer", "seller",
        "number_of_items", "amount_original", "amount_usd", "currency_contract", "currency_symbol")
    decoded = S.decode_sale_logs(t.logs, t.transactions, cfg, [c], blocks).withColumn(
        "minute", F.date_trunc("minute", F.col("block_time")))
    # Only the minutes of decoded sales need a WETH price: narrow the price series to them first.
    minutes = decoded.select("minute").distinct()
    weth = t.prices.where((F.col("contract_address") == F.lit(cfg.a("weth"))) & (F.col("blockchain") == "ethereum")
                          & F.col("price").isNotNull()).join(minutes, "minute", "left_semi")
    weth = weth.groupBy("minute").agg(F.max("price").alias("weth_price"))
    decoded = decoded.join(weth, "minute", "left")
    decoded = decoded.select(
        "block_number", "block_time", "tx_hash", "nft_contract_address", "token_id", "buyer", "seller",
        "number_of_items", "amount_original", (F.col("amount_original") * F.col("weth_price")).alias("amount_usd"),
        "currency_contract", "currency_symbol")
    rows = curated.unionByName(decoded)
    # Copies of one sale collapse to (row, copies) before the per-transaction numbering, so a
    # transaction repeated millions of times is one row in the window; the copies are then
    # expanded back with consecutive indexes.
    cols = rows.columns
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.partitionBy("tx_hash").orderBy(
        F.col("token_id").asc_nulls_first(), F.col("seller").asc_nulls_first(), F.col("buyer").asc_nulls_first(),
        F.col("amount_original").asc_nulls_first(), F.col("number_of_items").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in cols if c not in (
            "tx_hash", "token_id", "seller", "buyer", "amount_original", "number_of_items")])
    first = F.sum("_copies").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_copies")
    rows = distinct.withColumn("_first", first).withColumn(
        "evt_index", F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)))
    rows = rows.withColumn("evt_index", F.col("evt_index").cast("bigint"))
    rows = with_word_decimal_text(rows, "token_id", "_token_text")
    return rows.select(
        "block_number", "block_time", "tx_hash", "evt_index", hex_text(F.col("nft_contract_address")).alias(
            "contract_address"), F.col("_token_text").alias("token_id"),
        hex_text(F.col("buyer")).alias("buyer"), hex_text(F.col("seller")).alias("seller"),
        F.col("number_of_items").cast("bigint").alias("number_of_items"), "amount_original", "amount_usd",
        hex_text(F.col("currency_contract")).alias("currency_contract"), "currency_symbol",
    ).orderBy("block_number", "tx_hash", "evt_index")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _committed_ranges(spark: SparkSession, out: str) -> list[tuple[int, int, str]]:
    fs, pattern, _ = _fs(spark, f"{out}/_done/*")
    found = fs.globStatus(pattern) or []
    ranges = []
    for st in found:
        lo, hi, run = st.getPath().getName().split("_", 2)
        ranges.append((int(lo), int(hi), run))
    return sorted(ranges)


def _claim(spark: SparkSession, out: str, request: str) -> None:
    """Mark the folder as that of one request; fail if it is another's."""
    fs, pattern, jvm = _fs(spark, f"{out}/_request/*")
    found = [st.getPath().getName() for st in fs.globStatus(pattern) or []]
    if not found:
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{out}/_request/{request}"), False).close()
    elif found != [request]:
        raise ValueError(f"{out} holds another export: {found[0]}")


def read_incremental_export(spark: SparkSession, out: str) -> DataFrame:
    """The export table: every committed block range, each exactly once."""
    paths = [f"{out}/ranges/{lo:020d}_{hi:020d}_{run}" for lo, hi, run in _committed_ranges(spark, out)]
    if not paths:
        raise FileNotFoundError(f"no committed ranges under {out}")
    return spark.read.parquet(*paths).select(*EXPORT_COLUMNS)


def sales_export_incremental(t: Tables, cfg: LedgerConfig, contract, from_block: int, to_block: int,
                             range_size: int, out: str, stop_after: int | None = None) -> DataFrame:
    """Export block ranges of `range_size` in ascending order, each into its own folder, then mark it done.

    A range counts as written only once its done-marker exists, and the marker names the
    last block of the range; a restart resumes after the greatest finished block, so no
    range is lost or written twice, whatever the range size and the number of restarts.
    `stop_after` ends the run after that many ranges (to pause a long export). The folder
    belongs to the contract and first block it was begun with; any other request is refused.
    """
    c, lo, hi = validate_request(contract, from_block, to_block)
    if not isinstance(range_size, int) or range_size <= 0:
        raise ValueError("range_size must be a positive integer")
    spark = t.spark
    out = out.rstrip("/")
    _claim(spark, out, f"{c.hex()}_{lo}")
    done = _committed_ranges(spark, out)
    next_block = max([d[1] for d in done], default=lo - 1) + 1
    written = 0
    while next_block <= hi and (stop_after is None or written < stop_after):
        end = min(next_block + range_size - 1, hi)
        run = uuid.uuid4().hex[:12]
        target = f"{out}/ranges/{next_block:020d}_{end:020d}_{run}"
        sales_export(t, cfg, c, next_block, end).write.mode("errorifexists").parquet(target)
        fs, marker, _ = _fs(spark, f"{out}/_done/{next_block:020d}_{end:020d}_{run}")
        fs.create(marker, False).close()
        next_block = end + 1
        written += 1
    return read_incremental_export(spark, out).orderBy("block_number", "tx_hash", "evt_index")
