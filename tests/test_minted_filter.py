"""The minted-by-wallet sales filter against a brute-force reading of the same rows."""

from chainledger.operators.minted import minted_by_wallet_sales

# Made-up addresses and token ids for the test.
ME, OTHER = b"\x01" * 20, b"\x02" * 20
SHARED, OWN, FOREIGN, EXCLUDED = b"\x10" * 20, b"\x11" * 20, b"\x12" * 20, b"\x13" * 20


def _order(row):
    return tuple(b"" if v is None else (bytes(v) if isinstance(v, bytearray) else v) for v in row)


def brute(trades, mints, minter, shared, excluded):
    own = [(c, t) for m, c, t in mints if m == minter]
    own_contracts = {c for c, _ in own if c not in shared and c not in excluded}
    out = []
    for row in trades:
        c, t = row[1], row[2]
        if c is None:
            continue
        if c in shared:
            if t is not None and (c, t) in own:
                out.append(row)
        elif c not in excluded and c in own_contracts:
            out.append(row)
    return sorted(out, key=_order)


def test_filter_matches_brute_force(spark):
    mints = [(ME, SHARED, b"a"), (OTHER, SHARED, b"b"), (ME, OWN, b"x"), (ME, OWN, b"x"),  # repeated mint row
             (OTHER, FOREIGN, b"y"), (ME, EXCLUDED, b"z"), (None, OWN, b"w")]
    trades = [(1, SHARED, b"a"), (2, SHARED, b"a"), (3, SHARED, b"b"), (4, SHARED, None),
              (5, OWN, b"q"), (6, OWN, None), (7, FOREIGN, b"y"), (8, EXCLUDED, b"z"), (9, None, b"a"),
              (10, OWN, b"x"), (10, OWN, b"x")]  # a repeated trade row stays repeated
    schema_t = "id int, nft_contract_address binary, token_id binary"
    schema_m = "minter binary, nft_contract_address binary, token_id binary"
    got = minted_by_wallet_sales(spark.createDataFrame(trades, schema_t), spark.createDataFrame(mints, schema_m),
                                 ME, [SHARED], [EXCLUDED])
    got = sorted(((r[0], r[1], None if r[2] is None else bytes(r[2])) for r in got.collect()), key=_order)
    want = brute(trades, mints, ME, [SHARED], [EXCLUDED])
    assert got == want
    assert [r[0] for r in got] == [1, 2, 5, 6, 10, 10]
