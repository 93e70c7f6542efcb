import hashlib
import os
import random
import string

import pytest
from pyspark.sql import functions as F

from tablewise.llm import byte_bpe, multiset_hash, secrets, token_counts, toxicity

RANKS, WORDS = byte_bpe.default_ranks(), token_counts.default_tokenizer()


@pytest.fixture(scope="module")
def odd_texts(prose):
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: prose(1, 40_000),
        5: "a" * 80_000 + " <|endoftext|> b",
        6: "don't WE'LL it's 12345 é ´́e ñ 漢字 🙂  \r\n x " * 3000,
        7: "\n" * 70_000 + "z",
        8: "<|startoftext|>x<|endoftext|>",
    }


def test_bpe_matches_encoding_whole_texts(documents, odd_texts):
    encoding = byte_bpe.load_encoding(RANKS)
    docs = documents(list(odd_texts.items()))
    found = {r.doc_id: r for r in byte_bpe.round_trip_digests(docs, RANKS, keep_ids=True).collect()}
    for i, text in odd_texts.items():
        assert found[i].ids == encoding.encode_ordinary(text or "")
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    content = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS)
    assert {r.doc_id: bytes(r.content).decode() for r in content.collect()} == {i: t or "" for i, t in odd_texts.items()}
    assert byte_bpe.round_trip_digests(docs.where("false"), RANKS).count() == 0


def test_small_chunks_join_to_the_same_tokens(odd_texts, prose):
    encoding, counter = byte_bpe.load_encoding(RANKS), token_counts.load_counter(WORDS)
    for text in (odd_texts[6][:5000], prose(2, 900), "a" * 3000, " " * 900 + "x y"):
        pieces = byte_bpe.encode_pieces(encoding, text, size=120, overlap=4)
        assert [i for ids in pieces for i in ids] == encoding.encode_ordinary(text)
        assert counter.count_long(text, size=120, overlap=4) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_pieces_may_be_cut_anywhere_around_white_space():
    encoding = byte_bpe.load_encoding(RANKS)
    for gap in ("\n\n", "\n\n\n", "\t\t", " \n\n ", "  ", "\r\n\r\n", "\n \t"):
        text = gap.join(["foo", "bar", "it's", "12", "...", "foo bar"] * 6)
        for size in range(20, 60):
            for overlap in range(1, 12):
                pieces = byte_bpe.encode_pieces(encoding, text, size=size, overlap=overlap)
                assert [i for ids in pieces for i in ids] == encoding.encode_ordinary(text)


def test_token_counts_match_the_tokenizer(documents, odd_texts):
    counter = token_counts.load_counter(WORDS)
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(list(odd_texts.items())), WORDS).collect()}
    for i, text in odd_texts.items():
        count = len(counter.tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (count, len((text or "").encode()), count > 2048)


def test_toxicity_finds_held_out_documents(documents, prose):
    # Insults and labels are made up for the test.
    rows = [(i, prose(i, 40) + (" zorgfool " if i % 8 == 0 else " ") + prose(i + 5000, 40)) for i in range(1200)]
    docs = documents(rows + [(2000, None), (2001, "")])
    labels = docs.where("doc_id < 1200").select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).withColumn("held", toxicity.is_held_out())
    held = scored.where("held and doc_id < 1200").collect()
    assert held and all(r.predicted == (r.doc_id % 8 == 0) for r in held)
    assert {r.predicted for r in scored.where("doc_id >= 2000").collect()} == {0}
    assert scored.columns[: len(docs.columns)] == docs.columns
    few = toxicity.fit_toxicity(docs, labels.where("doc_id < 60"))
    assert toxicity.score_toxicity(docs.where("doc_id % 8 <> 0"), few).where("predicted = 1").count() == 0
    nothing = toxicity.fit_toxicity(docs, labels.where("false"))
    assert toxicity.score_toxicity(docs, nothing).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(docs.where("false"), nothing).count() == 0


def test_secrets_are_masked_and_numbers_stay(documents, prose):
    # All credentials are made up for the test.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(i, f"{prose(i, 20)} password={digest(i)[:20]} {prose(i + 1, 9)} {10**15 + i * 7919} {prose(i, 5)}") for i in range(80)]
    rows += [(100, None), (101, ""), (102, prose(3, 50)), (103, f'token = "{digest(7)[:40]}"'), (103, f'token = "{digest(7)[:40]}"')]
    docs = documents(rows)
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    got = {r.doc_id: r.text for r in masked.collect()}
    for i, text in rows:
        expected = text.replace(digest(i)[:20], secrets.MASK).replace(digest(7)[:40], secrets.MASK) if text else text
        assert got[i] == expected
    found = secrets.scan_secrets(docs).where("doc_id < 80").collect()
    assert all(dict(rows)[r.doc_id][r.start :].startswith(r.candidate) for r in found) and len(found) == 160
    assert secrets.mask_secrets(docs.where("false")).count() == 0


def test_rare_secrets_are_learned_and_one_kind_of_label_is_enough(documents, prose):
    # All credentials are made up for the test.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    numbers = [(i, " ".join(f"{prose(i * 9 + k, 3)} {10**15 + i * 7919 + k}" for k in range(40))) for i in range(100)]
    rare = [(200 + i, f"{prose(i, 9)} password={digest(i)[:24]} {prose(i, 9)}") for i in range(3)]
    key = "AKIA" + "Q7RZ" * 4
    found = secrets.find_candidates(documents(numbers + rare + [(300, f"{prose(5, 9)} {key} {prose(6, 9)}")]))
    found = found.withColumn("label", secrets.rule_label())
    sample = secrets.training_sample(found, 100).groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    sample = {r.label: r for r in sample.collect()}
    assert sample[1].n == 4 and 50 < sample[0].n < 200 and sample[1].weight == 100
    judged = secrets.judge_findings(found, 100).where("is_secret").collect()
    assert {r.doc_id for r in judged} == {200, 201, 202, 300}
    # Only confirmed secrets, and addresses that no rule labels.
    pages = [(400 + i, f"{prose(i, 9)} /{2000 + i}/11/{prose(i, 2).replace(' ', '-')}-{prose(i + 7, 2).replace(' ', '-')} {prose(i, 9)}") for i in range(9)]
    judged = secrets.scan_secrets(documents(rare + pages)).where("is_secret").collect()
    assert {r.doc_id for r in judged} == {200, 201, 202}


def test_short_broken_up_and_letter_only_secrets_are_found(documents, prose):
    # All credentials are made up for the test.
    key = "AKIA" + "QRZTWXYB" * 2
    secret = {
        1: ('password = "', "S3cure!Pass#2024", '" end'),
        2: ("db2_main_password=", "hunt3r!", ", then"),
        3: ("see ", key, "."),
        4: ("{'passphrase': '", "c0rrect horse battery", "'}"),
        5: ("https://x.org/?token=", "ab12cd", "&page=2"),
        6: ("login Password: ", "k9$wq", ""),
    }
    others = [(20, "the secret garden of the author, token by token"), (21, "password:\n\n\n\n"), (22, "secret" * 20_000), (23, "token: " + "." * 70_000 + "\n")]
    docs = documents([(i, "".join(parts)) for i, parts in secret.items()] + others)
    found = {(r.doc_id, r.start, r.candidate) for r in secrets.find_candidates(docs).collect()}
    assert {(i, len(lead), value) for i, (lead, value, _) in secret.items()} <= found
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert {i: masked[i] for i in secret} == {i: lead + secrets.MASK + rest for i, (lead, _, rest) in secret.items()}
    assert masked[20] == others[0][1]


def test_passwords_in_addresses_are_masked(documents):
    # Made-up logins.
    secret = {
        1: ("db = postgres://admin:", "Tr0ub4dor&3", "@db.internal:5432/app"),
        2: ("clone https://", None, "host.org:8080/a@b and mailto:me@host.org"),
        3: ("redis://:", "plainwords", "@10.0.0.7/0"),
        4: ("mysql+driver://app:", "p@ss:w0rd", "@[::1]/x, then http://a.b/c"),
        5: ("see postgres://user:password@localhost/db or amqp://me:${PW}@host", None, ""),
        7: ("git clone https:", "//ghp_" + "a1B2" * 9, ":x-oauth-basic@host.org/x"),
        6: ("fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8", None, " today"),
    }
    docs = documents([(i, "".join(p or "" for p in parts)) for i, parts in secret.items()])
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked == {i: lead + (secrets.MASK if value else "") + rest for i, (lead, value, rest) in secret.items()}


def test_the_forest_tells_apart_what_no_rule_decides(documents, prose):
    # Made-up keys and page addresses, labelled by how they are made; nothing announces them.
    rng = random.Random(8)
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))) + "7"
    slug = lambda i: "-".join(prose(i, 4).split()) + f"-{rng.randint(10, 2030)}"
    rows = [(i, f"{prose(i, 9)} password = {key()} {prose(i + 1, 9)} order {rng.randint(10**13, 10**15)} {prose(i + 2, 5)}") for i in range(100)]
    rows += [(i, f"{prose(i, 9)} {key()} {prose(i + 1, 9)}") for i in range(100, 200)]
    rows += [(i, f"{prose(i, 9)} {slug(i)} {prose(i + 1, 9)}") for i in range(200, 300)]
    open_findings = secrets.scan_secrets(documents(rows)).where("label is null").collect()
    kept = [r.doc_id for r in open_findings if r.is_secret]
    assert {r.doc_id // 100 for r in open_findings} == {1, 2} and len(open_findings) > 180
    assert sum(i < 200 for i in kept) >= 90 and sum(i >= 200 for i in kept) <= 10


def vectors(docs):
    return docs.select("doc_id", multiset_hash.fingerprint(F.coalesce("text", F.lit(""))).alias("v"))


def test_fingerprints_grow_and_shrink_by_paragraphs_in_any_order(documents, prose):
    parts = ["\n".join(f"{prose(i * 50 + k, 12)}; {prose(k, 3)}." for k in range(40)) for i in range(3)] + ["", "x", "x\nx"]
    pairs = [(a, b) for a in parts for b in parts]
    rows = documents([(i, "\n".join(pair)) for i, pair in enumerate(pairs)])
    one, other = (vectors(documents([(i, pair[k]) for i, pair in enumerate(pairs)])).withColumnRenamed("v", name) for k, name in enumerate("ab"))
    both = vectors(rows).join(one, "doc_id").join(other, "doc_id")
    got = both.select("*", multiset_hash.insert(F.col("a"), F.col("b")).alias("sum"), multiset_hash.delete(F.col("v"), F.col("b")).alias("rest"))
    assert all(r["sum"] == r.v and r.rest == r.a for r in got.collect())
    turned = {tuple(r.v) for r in vectors(documents([(1, parts[0]), (2, "\n".join(reversed(parts[0].split("\n"))))])).collect()}
    assert len(turned) == 1 and len({tuple(r.v) for r in vectors(documents(list(enumerate(parts)))).collect()}) == len(parts)


def alike(docs, one, other):
    found = vectors(docs.where(F.col("doc_id") == one)).join(vectors(docs.where(F.col("doc_id") == other)).select(F.col("v").alias("w")))
    return found.select(multiset_hash.likeness(F.col("v"), F.col("w"))).first()[0]


def test_likeness_estimates_the_share_of_common_clauses(documents, prose):
    clauses = [f"{prose(k, 9)}." for k in range(400)]
    short = documents([(1, " ".join(clauses[:200])), (2, " ".join(clauses[50:250])), (3, " ".join(clauses[200:])), (4, None), (5, "")])
    # An estimate's standard deviation is about 0.09.
    assert 0.4 < alike(short, 1, 2) < 1 and alike(short, 1, 3) < 0.35 and alike(short, 4, 5) == 1.0
    rows = [(i, "\n".join(f"{i} line {k}" for k in range(40_000))) for i in (1, 2)]
    long = documents([*rows, (3, rows[0][1][: len(rows[0][1]) * 3 // 4])])
    assert alike(long, 1, 2) < 0.4 and alike(long, 3, 1) > 0.6
