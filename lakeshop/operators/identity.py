"""Identity resolution: identifiers, stitching, matching and master ids.

Records are accounts ('users', keyed by user_id) and marketplace buyers
('market', keyed by mp_order_id at the document's latest sync).  Each record
yields cleaned identifiers with a trust rank:

    1 loyalty_id, 2 account e-mail, 3 phone, 4 marketplace e-mail, 5 name and address.

Account and marketplace e-mails share the type 'email', so they match each
other.  An identifier held by more than `max_holders` records (a shop
landline, a reseller mailbox) links nothing: it would merge strangers and is
also the hot key that would skew every join.  Stitching is connected
components on the record-identifier graph by iterated min-label propagation,
checkpointed each round, and it stops with an error if it has not converged
within its round limit.  Results never depend on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.keys import salted_id
from lakeshop.functions.text import (
    DEFAULT_COUNTRY_CODE,
    clean_email,
    clean_loyalty_id,
    clean_phone,
    name_address_key,
)
from lakeshop.functions.graph import components
from lakeshop.operators.orders import latest_documents
from lakeshop.operators.similarity import similar_pairs
from lakeshop.session import ensure_checkpoint_dir
from lakeshop.sources.sinks import kept

MAX_HOLDERS = 20
MAX_ROUNDS = 60
LINK_TYPES = ("loyalty_id", "email", "phone")


def docs_schema():
    """Schema of marketplace documents, for an empty document set."""
    from lakeshop.sources.schemas import MARKET_ORDERS

    return MARKET_ORDERS


# Value left by erasure; it identifies nobody and must never link records.
REDACTED = "REDACTED"


def _real(name: str) -> F.Column:
    """The column, with the erasure placeholder read as missing."""
    return F.when(F.col(name) != F.lit(REDACTED), F.col(name))


def _ident(type_: str, value: F.Column, rank: int) -> F.Column:
    return F.struct(F.lit(type_).alias("identifier_type"), value.alias("identifier_value"), F.lit(rank).alias("trust_rank"))


def extract_identifiers(
    users: DataFrame,
    docs: DataFrame,
    include_name_address: bool = True,
    country_code: str = DEFAULT_COUNTRY_CODE,
) -> DataFrame:
    """One row per record and identifier type with a non-empty cleaned value.

    Columns: source, record_id, identifier_type, identifier_value,
    trust_rank, seen_at.  Documents are read at their latest sync.  Values
    redacted by an erasure are not identifiers.
    """
    user_ids = [
        _ident("loyalty_id", clean_loyalty_id(_real("loyalty_id")), 1),
        _ident("email", clean_email(_real("email")), 2),
        _ident("phone", clean_phone(_real("phone_number"), country_code), 3),
    ]
    doc_ids = [_ident("email", clean_email(_real("user_email")), 4)]
    if include_name_address:
        user_ids.append(_ident("name_address", name_address_key(_real("name"), _real("address")), 5))
        doc_ids.append(_ident("name_address", name_address_key(_real("buyer_name"), _real("shipping_address")), 5))
    u = users.select(
        F.lit("users").alias("source"),
        F.col("user_id").cast("string").alias("record_id"),
        F.col("last_updated_at").alias("seen_at"),
        F.inline(F.array(*user_ids)),
    )
    latest = latest_documents(docs, ["user_email", "buyer_name", "shipping_address", "synced_at"])
    m = latest.select(
        F.lit("market").alias("source"),
        F.col("mp_order_id").alias("record_id"),
        F.col("synced_at").alias("seen_at"),
        F.inline(F.array(*doc_ids)),
    )
    cols = ["source", "record_id", "identifier_type", "identifier_value", "trust_rank", "seen_at"]
    return u.unionByName(m).where(F.col("identifier_value").isNotNull()).select(*cols)


def record_label(source: F.Column | str = "source", record_id: F.Column | str = "record_id") -> F.Column:
    """'u:<user_id>' for accounts, 'm:<mp_order_id>' for documents."""
    s = F.col(source) if isinstance(source, str) else source
    r = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.concat(F.when(s == "users", F.lit("u:")).otherwise(F.lit("m:")), r)


def linking_identifiers(identifiers: DataFrame, max_holders: int = MAX_HOLDERS, min_holders: int = 1) -> DataFrame:
    """Identifiers of the linking types held by `min_holders` to `max_holders` distinct records."""
    ids = identifiers.where(F.col("identifier_type").isin(*LINK_TYPES))
    holders = ids.groupBy("identifier_type", "identifier_value").agg(
        F.count_distinct("source", "record_id").alias("_holders")
    )
    kept = holders.where(F.col("_holders").between(min_holders, max_holders)).select("identifier_type", "identifier_value")
    return ids.join(kept, ["identifier_type", "identifier_value"], "left_semi")


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Component of every node of a bipartite node-group graph: `node`, `component` (the smallest node label in it).

    `edges` has columns `node` and `group` (a record and an identifier).  The
    rounds grow with the logarithm of the longest chain.
    """
    marked = edges.select(F.concat(F.lit("n"), "node").alias("node"), F.concat(F.lit("z"), "group").alias("group"))
    found = components(marked, max_rounds).where(F.col("node").startswith("n"))  # records sort before identifiers
    return found.select(F.substring("node", 2, 1 << 30).alias("node"), F.substring("component", 2, 1 << 30).alias("component"))


def all_records(users: DataFrame, docs: DataFrame) -> DataFrame:
    """Every account and every marketplace document as (source, record_id)."""
    u = users.select(F.lit("users").alias("source"), F.col("user_id").cast("string").alias("record_id"))
    m = docs.select(F.lit("market").alias("source"), F.col("mp_order_id").alias("record_id")).distinct()
    return u.unionByName(m)


def record_components(
    identifiers: DataFrame,
    records: DataFrame | None = None,
    max_holders: int = MAX_HOLDERS,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Component of every record: source, record_id, component_id, component_size.

    Records sharing a linking identifier, directly or through a chain, form
    one component; a record without a linking identifier is alone.
    `records` lists every record (those without any identifier included);
    by default the records holding an identifier.
    """
    if records is None:
        records = identifiers.select("source", "record_id").distinct()
    records = records.select("source", "record_id").withColumn("node", record_label())
    # An identifier of a single record links nothing, and most are: the rounds need not carry them.
    links = linking_identifiers(identifiers, max_holders, min_holders=2).select(
        record_label().alias("node"), F.concat_ws(":", "identifier_type", "identifier_value").alias("group")
    )
    comps = connected_components(links, max_rounds)
    labeled = records.join(comps, "node", "left").withColumn(
        "component_id", F.coalesce(F.col("component"), F.col("node"))
    )
    sizes = labeled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labeled.join(sizes, "component_id").select("source", "record_id", "component_id", "component_size")


def identity_graph(
    users: DataFrame,
    docs: DataFrame,
    salt: str,
    max_holders: int = MAX_HOLDERS,
    max_rounds: int = MAX_ROUNDS,
    country_code: str = DEFAULT_COUNTRY_CODE,
) -> tuple[DataFrame, DataFrame]:
    """Stitch accounts and buyers into customers.

    Returns (graph, record_masters).  `graph` has one row per kept
    identifier: identifier_type, identifier_value, master_user_id,
    last_seen_timestamp.  A customer's master id is the salted SHA-256 of its
    best identifier (lowest rank, then smallest value).  `record_masters`
    maps every record (source, record_id) to its master; a record with no
    kept identifier is its own customer, keyed by its source key.
    """
    ensure_checkpoint_dir(users.sparkSession)
    # The identifiers feed the holder counts, the stitching and the graph;
    # they are computed once and read back from the shared checkpoint folder.
    ids = extract_identifiers(users, docs, include_name_address=False, country_code=country_code).checkpoint()
    comps = record_components(ids, all_records(users, docs), max_holders, max_rounds).checkpoint()
    links = linking_identifiers(ids, max_holders)
    # The best identifiers and the graph are both taken from these rows.
    kept_comp = kept(links.join(comps.select("source", "record_id", "component_id"), ["source", "record_id"]), "identity-links")
    best = kept_comp.groupBy("component_id").agg(
        F.min(F.struct("trust_rank", "identifier_value", "identifier_type")).alias("_best")
    ).select("component_id", salted_id(salt, F.col("_best.identifier_type"), F.col("_best.identifier_value")).alias("master_user_id"))
    graph = (
        kept_comp.groupBy("identifier_type", "identifier_value")
        .agg(F.first("component_id").alias("component_id"), F.max("seen_at").alias("last_seen_timestamp"))
        .join(best, "component_id")
        .select("identifier_type", "identifier_value", "master_user_id", "last_seen_timestamp")
    )
    own_key = F.when(F.col("source") == "users", F.lit("user_id")).otherwise(F.lit("mp_order_id"))
    record_masters = comps.join(best, "component_id", "left").select(
        "source",
        "record_id",
        F.coalesce(F.col("master_user_id"), salted_id(salt, own_key, F.col("record_id"))).alias("master_user_id"),
    )
    return graph, record_masters


def match_known_identifiers(docs: DataFrame, graph: DataFrame) -> DataFrame:
    """Each document (latest sync) with the graph's master for its cleaned e-mail, else NULL."""
    latest = latest_documents(docs, ["user_email", "synced_at"]).select("mp_order_id", clean_email("user_email").alias("email"))
    emails = graph.where(F.col("identifier_type") == "email").select(
        F.col("identifier_value").alias("email"), "master_user_id"
    )
    return latest.join(emails, "email", "left").select("mp_order_id", "email", "master_user_id")


def fuzzy_identity_match(users: DataFrame, docs: DataFrame, max_distance: int = 2) -> DataFrame:
    """Match buyers whose e-mail is unknown to accounts by similar name and address.

    Only documents whose cleaned e-mail equals no account's (NULL included)
    take part; candidates are accounts with a non-empty name and address.
    The nearest account within `max_distance` edits of the 'name|address'
    text wins, ties to the smallest user_id.  Matches never chain.
    """
    latest = latest_documents(docs, ["user_email", "buyer_name", "shipping_address", "synced_at"])
    account_emails = users.select(clean_email("email").alias("_email")).where(F.col("_email").isNotNull()).distinct()
    unknown = latest.withColumn("_email", clean_email("user_email")).join(account_emails, "_email", "left_anti")
    probes = unknown.select("mp_order_id", name_address_key("buyer_name", "shipping_address").alias("_key"))
    cands = users.select("user_id", name_address_key("name", "address").alias("_ckey")).where(F.col("_ckey").isNotNull())
    pairs = similar_pairs(probes, "mp_order_id", "_key", cands, "user_id", "_ckey", max_distance)
    best = pairs.groupBy("mp_order_id").agg(F.min(F.struct("distance", "user_id")).alias("_b"))
    return probes.select("mp_order_id").join(best, "mp_order_id", "left").select(
        "mp_order_id", F.col("_b.user_id").alias("user_id"), F.col("_b.distance").cast("int").alias("distance")
    )


def change_identifiers(changes: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE) -> DataFrame:
    """Cleaned loyalty id, e-mail and phone of each 'c' or 'u' after-image, one row per identifier."""
    ch = changes.where(F.col("op").isin("c", "u")).dropDuplicates(["change_id"])
    return ch.select(
        "change_id",
        "user_id",
        F.inline(
            F.array(
                _ident("loyalty_id", clean_loyalty_id("loyalty_id"), 1),
                _ident("email", clean_email("email"), 2),
                _ident("phone", clean_phone("phone_number", country_code), 3),
            )
        ),
    ).where(F.col("identifier_value").isNotNull())


def identity_conflicts(changes: DataFrame, graph: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE) -> DataFrame:
    """Changes whose identifiers point to two or more existing customers; nothing is merged."""
    hits = change_identifiers(changes, country_code).join(
        graph.select("identifier_type", "identifier_value", "master_user_id"), ["identifier_type", "identifier_value"]
    )
    per_change = hits.groupBy("change_id", "user_id").agg(
        F.array_sort(F.collect_set("master_user_id")).alias("masters"), F.count(F.lit(1)).cast("int").alias("hits")
    )
    return per_change.where(F.size("masters") >= 2)


def refresh_identity_graph(graph: DataFrame, docs: DataFrame, salt: str) -> DataFrame:
    """Advance the graph with a batch of documents; existing masters never change.

    E-mail rows take the latest sync time of batch documents with that
    e-mail; batch e-mails new to the graph are added with a master minted
    from the e-mail.  Applying the same batch twice gives the same graph.
    """
    batch = (
        latest_documents(docs, ["user_email", "synced_at"])
        .select(clean_email("user_email").alias("identifier_value"), "synced_at")
        .where(F.col("identifier_value").isNotNull())
        .groupBy("identifier_value")
        .agg(F.max("synced_at").alias("_seen"))
        .withColumn("identifier_type", F.lit("email"))
    )
    j = graph.join(batch, ["identifier_type", "identifier_value"], "full")
    return j.select(
        "identifier_type",
        "identifier_value",
        F.coalesce(F.col("master_user_id"), salted_id(salt, F.col("identifier_type"), F.col("identifier_value"))).alias(
            "master_user_id"
        ),
        F.when(F.col("last_seen_timestamp").isNull(), F.col("_seen"))
        .otherwise(F.greatest("last_seen_timestamp", "_seen"))
        .alias("last_seen_timestamp"),
    )


def users_cleansed(
    users: DataFrame,
    record_masters: DataFrame,
    country_code: str = DEFAULT_COUNTRY_CODE,
) -> DataFrame:
    """One cleansed profile per customer holding at least one account.

    Each attribute is the cleaned value of the account with the latest
    `last_updated_at` among those where it is non-NULL (ties to the larger
    user_id).
    """
    from lakeshop.operators.users import ATTRIBUTES, clean_contacts

    masters = record_masters.where(F.col("source") == "users").select(
        F.col("record_id").cast("bigint").alias("user_id"), "master_user_id"
    )
    clean = clean_contacts(users.select("user_id", *ATTRIBUTES, "created_at", "last_updated_at"), country_code)
    j = clean.join(masters, "user_id")
    order = F.struct("last_updated_at", "user_id")
    return j.groupBy("master_user_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("user_ids"),
        *[F.max_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in ["name", "email", "phone_number", "loyalty_id", "address"]],
        F.min("created_at").alias("created_at"),
        F.max("last_updated_at").alias("last_updated_at"),
    )


def assign_master_ids(
    records: DataFrame,
    graph: DataFrame,
    users: DataFrame,
    salt: str,
    max_distance: int = 2,
    max_holders: int = MAX_HOLDERS,
    max_rounds: int = MAX_ROUNDS,
    batch_records: DataFrame | None = None,
) -> DataFrame:
    """Run the whole cascade on a batch of identifier rows.

    `records` holds (source, record_id, identifier_type, identifier_value,
    trust_rank) rows of the new batch.  In order: (1) a record whose
    identifiers the graph knows takes the master of its most trusted known
    identifier (then the smallest master); (2) an unmatched record takes the
    best-ranked master found in its connected component within the batch;
    (3) a marketplace buyer left over is matched to an account by name and
    address; (4) what remains gets a master minted from its component's best
    identifier, or from its source key when it has none.  Existing masters
    never change; `method` says which step decided.  `batch_records`
    (source, record_id) lists every record of the batch, those without any
    identifier included.  `records` is read several times and should be stored.
    """
    ensure_checkpoint_dir(records.sparkSession)
    recs = (batch_records if batch_records is not None else records).select("source", "record_id").distinct()
    known = records.join(
        graph.select("identifier_type", "identifier_value", "master_user_id"), ["identifier_type", "identifier_value"]
    )
    by_known = known.groupBy("source", "record_id").agg(
        F.min(F.struct("trust_rank", "master_user_id")).alias("_k")
    ).select("source", "record_id", F.col("_k.master_user_id").alias("_known"), F.col("_k.trust_rank").alias("_known_rank"))
    comps = kept(record_components(records, recs, max_holders, max_rounds), "record-components")
    comp_master = (
        comps.join(by_known, ["source", "record_id"])
        .groupBy("component_id")
        .agg(F.min(F.struct("_known_rank", "_known")).alias("_c"))
        .select("component_id", F.col("_c._known").alias("_comp_master"))
    )
    best_ident = (
        linking_identifiers(records, max_holders)
        .join(comps, ["source", "record_id"])
        .groupBy("component_id")
        .agg(F.min(F.struct("trust_rank", "identifier_value", "identifier_type")).alias("_b"))
        .select("component_id", salted_id(salt, F.col("_b.identifier_type"), F.col("_b.identifier_value")).alias("_minted"))
    )
    name_addr = records.where(F.col("identifier_type") == "name_address").select(
        "source", "record_id", F.col("identifier_value").alias("_key")
    )
    user_keys = users.select(
        F.col("user_id").alias("_cand"), name_address_key("name", "address").alias("_ckey")
    ).where(F.col("_ckey").isNotNull())
    user_masters = graph.select("identifier_type", "identifier_value", "master_user_id")
    step = (
        recs.join(by_known, ["source", "record_id"], "left")
        .join(comps, ["source", "record_id"], "left")
        .join(comp_master, "component_id", "left")
        .join(best_ident, "component_id", "left")
    )
    open_docs = step.where(
        F.col("_known").isNull() & F.col("_comp_master").isNull() & (F.col("source") == "market")
    ).join(name_addr, ["source", "record_id"])
    fuzzy = similar_pairs(
        open_docs.select(F.col("record_id").alias("_rid"), "_key"), "_rid", "_key", user_keys, "_cand", "_ckey", max_distance
    )
    fuzzy_best = fuzzy.groupBy("_rid").agg(F.min(F.struct("distance", "_cand")).alias("_f")).select(
        F.col("_rid").alias("record_id"), F.lit("market").alias("source"), F.col("_f._cand").alias("_fuzzy_user")
    )
    # A matched account's master: that of its most trusted identifier the graph holds.
    account_ids = extract_identifiers(users, users.sparkSession.createDataFrame([], docs_schema()), include_name_address=False)
    account_master = (
        account_ids.join(user_masters, ["identifier_type", "identifier_value"])
        .groupBy(F.col("record_id").cast("bigint").alias("_fuzzy_user"))
        .agg(F.min(F.struct("trust_rank", "master_user_id")).alias("_am"))
        .select("_fuzzy_user", F.col("_am.master_user_id").alias("_fuzzy"))
    )
    # An account that holds no identifier in the graph has the master minted from its own id.
    minted = salted_id(salt, F.lit("user_id"), F.col("_fuzzy_user").cast("string"))
    fuzzy_master = fuzzy_best.join(account_master, "_fuzzy_user", "left").select("source", "record_id", F.coalesce("_fuzzy", minted).alias("_fuzzy"))
    own_key = F.when(F.col("source") == "users", F.lit("user_id")).otherwise(F.lit("mp_order_id"))
    out = step.join(fuzzy_master, ["source", "record_id"], "left")
    return out.select(
        "source",
        "record_id",
        F.coalesce("_known", "_comp_master", "_fuzzy", "_minted", salted_id(salt, own_key, F.col("record_id"))).alias(
            "master_user_id"
        ),
        F.when(F.col("_known").isNotNull(), "known")
        .when(F.col("_comp_master").isNotNull(), "component")
        .when(F.col("_fuzzy").isNotNull(), "fuzzy")
        .otherwise("new")
        .alias("method"),
    )
