"""Configuration of the DAO's ledger: addresses, calendars, rates and artwork periods.

Every report reads its constants from a :class:`LedgerConfig`, so a deployment on another
chain or for another collection changes configuration, not code. The defaults describe
the art DAO whose tables this library was written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


def addr(hex_text: str) -> bytes:
    """A '0x'-prefixed (or bare) hex address or hash, in any case, as bytes."""
    text = hex_text.strip()
    if text[:2].lower() == "0x":
        text = text[2:]
    return bytes.fromhex(text)


def utc(text: str) -> datetime:
    """'YYYY-MM-DD HH:MM' read as a UTC instant."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc)


# Named addresses of the DAO and of the contracts it deals with, as published with the data.
ADDRESSES: dict[str, str] = {
    "token": "0x6885f638c0b9ac4eacd16433c53b69ae7feefe6a",
    "token_base": "0x8f87c43f85a9d1c31b3ee8eceb534209092302eb",
    "weth": "0xa73c0e25b5ae19bff63f25849f20032473ee9bbc",
    "steth": "0x7686c7c8dcbb6bc80835f42d48f1afebde1f63e1",
    "wsteth": "0xbdc24a0b865d446b6fbac836514d732550c3fbec",
    "usdc": "0x3dfa56fc11696da92221e9faa99867affd0802cf",
    "usdc_base": "0x1ab666d7f7d8cdf4f9dd0c9ed57533aac72e76cb",
    "treasury_a": "0xffa8d53be4269164ee0cf8069991ea8377cc35bf",
    "treasury_b": "0xd714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea",
    "treasury_c": "0x2c5818c440c26038b565fcd8c983a767c82bd81d",
    "seller_a": "0x2f7ecda33c1786c018018400a32b7427eeda4625",
    "seller_b": "0xfcf6f764777691592b6944f80a343e2b5aea4a1b",
    "vault": "0x7d4b8f76663bdbbf67023b44a431c59f6e4a3141",
    "team_1": "0xd72264dabefc50ad382668723cac215e483d1c06",
    "team_2": "0xf08a5e93aac7567d1e85ab8a76c01d755adf4728",
    "team_3": "0x237be1826bf97c29a5925bfe6a78d26c83864530",
    "team_4": "0xaefbeac3369d836112f690d901e42750ba18fb33",
    "airdrop": "0x88d8f5da7e7bd1d26c8856419260cda6331a453d",
    "pool_v2": "0x94f1648390c711f0b680dbe3d50f258969344ba9",
    "pool_v3": "0x74e37905d65cb7acd13b7279c292e2d56ca031ec",
    "rewards_old": "0x547803c93119a348294fc80e5a3af2a83e033998",
    "rewards_new": "0x6b5eae3b7324ecfff66c89d9d646727040be112e",
    "liq_mining": "0x954d3b0f6dda205b1314914b9a9789939c6898e6",
    "payroll": "0x93d804d5f92c9268ea66d5cad5ef0f0c351fcf74",
    "pass_excluded": "0x9a6e8ef6142c58c636faab8aab351c34ff49c536",
    "shared_art": "0x3564b917bda30b290f40e67cad79d8372d7d007e",
    "art_p2": "0xc1ba706e593b7bc01f410df9d49912d1bba7b1dc",
    "art_p3": "0xba9ab776624f3e169019b9ca398a506d9cbf556c",
    "art_p4": "0x6fa3d695d02a83ebd6b6c0f854ba65565a0438be",
    "art_p5": "0x07a3c0031361fda19f53f720fdea31c50ae3cbbc",
    "art_p6_9": "0x13dbd4c74ab626d445002fead242d003173cf8a7",
    "art_p10_13": "0xe3d40b78d3e1a405d60342e1013381e21c81821a",
    "art_p14": "0x1c93682cb84bb60dd70546eb1f6201f7808967d5",
    "pass": "0x8c238428c757a23c1c5a8c705d3d0bb198024be1",
    "pipes": "0x772e864cbb33fb30acdced413107bda9d07f3465",
    "collab_1": "0x51aad6fa91041a44e48dfaf97df03070af1e1e4a",
    "collab_2": "0xd7acc659e3ebc323fef9eb5234b5ec57947cb168",
    "collab_3": "0x2c669c840fab524a0e4159dd65a2f71b88f6f810",
    "collab_4": "0xa4ed0a92320bdf259b17023e9fdfa868e37b6cbd",
    "collab_sender": "0x62abb1b1d78cab725e91935e4ff65d247b6eac03",
    "collab_payer": "0xfa72d0c34ac7311a5a021ed660600c942886011c",
    "collab_usdc_payer": "0xa4081c1d3144c7d97674c38ce44405ee7277bc97",
    "batch_market": "0xc1d4ee44359e7adabcd0c5b1ebd6e04d5b6aa353",
    "mkt_bazaar": "0xb525f2d182e7870c363f55a6348777a151b465d6",
    "mkt_market": "0x143b1a62a54cc240fa2d7f6e9ec624fc1629ac6e",
    "mkt_auction_house": "0xfab14b3a5f7c4c4af7c758c27935e7e0802d8188",
    "native": "0xeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee",
    "burn": "0x000000000000000000000000000000000000dead",
    "zero": "0x0000000000000000000000000000000000000000",
}

# topic0 of the marketplace's batch-offer sale event.
BATCH_OFFER_TOPIC0 = "0xb2dcfaeb6b0ef5ac6736010e6eac698d5a8626584864655ffec942907772bdc2"

# Names of the fourteen artwork periods, in period order.
PERIOD_NAMES = (
    "Genesis", "Fragmentation", "Paradox", "Rebellion", "Absurdism",
    "Interstice", "Temporal Echoes", "Morphogenesis", "Synthetic Histories",
    "Cosmic Garden", "Liminal Thresholds", "Semantic Drift", "Attention Economy",
    "Collapse Aesthetics",
)


@dataclass(frozen=True)
class PeriodRule:
    """Artwork period `period`: sales on `contract`, optionally limited to listed ids or an id range."""

    period: int
    contract: str
    ids: tuple[int, ...] | None = None
    id_range: tuple[int, int] | None = None


def default_period_rules() -> tuple[PeriodRule, ...]:
    # Period 1 is a list of 52 ids on a contract shared with other artists: 41000 + 7k for k = 0..51.
    rules = [PeriodRule(1, "shared_art", ids=tuple(41000 + 7 * k for k in range(52)))]
    rules += [PeriodRule(p, name) for p, name in zip(range(2, 6), ("art_p2", "art_p3", "art_p4", "art_p5"))]
    # Periods 6-9 and 10-13 split ids 1-52 of one contract each into blocks of 13.
    for first, contract in ((6, "art_p6_9"), (10, "art_p10_13")):
        for i in range(4):
            rules.append(PeriodRule(first + i, contract, id_range=(13 * i + 1, 13 * i + 13)))
    rules.append(PeriodRule(14, "art_p14", id_range=(1, 13)))
    return tuple(rules)


@dataclass(frozen=True)
class AllocationStep:
    """From `starts` (a week_start instant) on, each share is a (base, fraction) pair; base is 'T' or 'E'."""

    starts: datetime
    treasury: tuple[str, float] | None
    active: tuple[str, float] | None
    retroactive: tuple[str, float] | None


def default_allocation() -> tuple[AllocationStep, ...]:
    # Revenue allocation schedule: cut-overs at 22:00 UTC, each instant belonging to the later regime.
    return (
        AllocationStep(utc("2022-04-19 22:00"), ("E", 1.0), None, None),
        AllocationStep(utc("2022-11-01 22:00"), ("T", 0.5), ("E", 0.25), ("E", 0.25)),
        AllocationStep(utc("2023-05-30 22:00"), ("T", 0.5), ("T", 0.5), None),
    )


def default_supply_groups() -> tuple[tuple[str, tuple[str, ...]], ...]:
    # Wallet groups of the token's supply breakdown, in output order.
    return (
        ("burned", ("burn",)),
        ("gov_staking", ("vault",)),
        ("treasury", ("treasury_a", "treasury_b")),
        ("team", ("team_1", "team_2", "team_3", "team_4")),
        ("airdrop", ("airdrop",)),
        ("uni_v2_lp", ("pool_v2",)),
        ("uni_v3_lp", ("pool_v3",)),
        ("rewards_wallet", ("rewards_old", "rewards_new")),
        ("liquidity_mining", ("liq_mining",)),
    )


@dataclass(frozen=True)
class LedgerConfig:
    """All constants the reports depend on."""

    addresses: dict[str, str] = field(default_factory=lambda: dict(ADDRESSES))
    batch_offer_topic0: str = BATCH_OFFER_TOPIC0
    # Reporting starts: weekly series, and the supply and treasury series.
    start: datetime = utc("2021-10-19 22:00")
    balance_start: datetime = utc("2021-10-05 22:00")
    # Reporting time used when a caller gives none.
    as_of: datetime = utc("2026-01-16 12:00")
    primary_sellers: tuple[str, ...] = ("seller_a", "seller_b")
    primary_rate: float = 0.85
    secondary_rate: float = 0.10
    period_rules: tuple[PeriodRule, ...] = field(default_factory=default_period_rules)
    # Contracts whose curated sales are reconciled with decoded batch-offer logs.
    batch_offer_contracts: tuple[str, ...] = ("shared_art", "art_p2", "art_p3")
    pass_unit_price: float = 0.03
    royalty_currencies: tuple[str, ...] = ("ETH", "WETH")
    allocation: tuple[AllocationStep, ...] = field(default_factory=default_allocation)
    supply_groups: tuple[tuple[str, tuple[str, ...]], ...] = field(default_factory=default_supply_groups)
    team_share: int = 5  # the team gets one part in so many of all tokens
    treasury_wallets: tuple[str, ...] = ("treasury_a", "treasury_b", "treasury_c")
    governance_space: str = "qx-artfund.eth"
    quorum: float = 500_000.0
    approval_pct: float = 66.66
    token_symbol: str = "TKN"
    collab_share: float = 0.85 / 2

    def a(self, name: str) -> bytes:
        """Bytes of a named address."""
        return addr(self.addresses[name])

    def many(self, names) -> list[bytes]:
        return [self.a(n) for n in names]

    @property
    def art_contracts(self) -> list[bytes]:
        seen: list[bytes] = []
        for rule in self.period_rules:
            b = self.a(rule.contract)
            if b not in seen:
                seen.append(b)
        return seen


DEFAULT = LedgerConfig()
