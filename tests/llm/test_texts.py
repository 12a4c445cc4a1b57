"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskwatch.llm.components import components
from riskwatch.llm.labelled import held_out
from riskwatch.llm.paragraph_sketch import compare_fingerprints, compare_versions, differences, digests, fingerprints, likeness
from riskwatch.llm.piece_encoding import decode_pieces, encode_pieces, round_trip
from riskwatch.llm.quality import _word, quality, random_vectors, train_quality
from riskwatch.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links, simhash, trie_links
from riskwatch.llm.spans import WINDOW, drop_repeated_spans
from riskwatch.llm.surrogates import replace_personal_data
from riskwatch.llm.tiling import drop_leaking, leaks
from riskwatch.llm.token_archive import TokenFile, WordTokenizer, read_archive, train_dictionary, write_archive
from riskwatch.llm.toxicity import THRESHOLD, Reader, drop_toxic, toxicity, train_toxicity, word_shares

KIND = "doc_id long, text string, row string"  # row: a column of a name that operators might use themselves
ODD = ["", None, " ", "a  b", "é" * 80, "🎉 x\n\n y\x00", "▁a ▁", "same words again " * 60, "x" * 30_000]


def words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def rows(texts):
    return [(i, text, "own") for i, text in enumerate(texts)]


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_pieces_equal_the_library_and_decode_back(spark):
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD, "The café's naïve façade, 12,345 times!", " ".join(words(300, 1))]
    found = spark.createDataFrame(rows(texts), KIND).select("text", encode_pieces("text", model).alias("ids"))
    found = found.withColumn("decoded", decode_pieces("ids", model)).withColumn("both", round_trip("text", model))
    for text, ids, decoded, both in found.collect():
        assert ids == [*library.encode(text or ""), library.eos_id()]
        assert decoded == library.decode(ids)
        assert (both.ids, both.decoded) == (ids, decoded)


def test_known_words_are_those_of_a_least_share(spark):
    texts = ["One two, two 3 THREE!", "three (three) two", None, ""]
    found = word_shares(spark.createDataFrame(rows(texts), KIND).repartition(3), 2 / 7)
    assert {word: round(7 * np.exp(share)) for word, share in found.items()} == {"two": 3, "three": 3}
    assert word_shares(spark.createDataFrame([], KIND)) == {}


def test_token_files_hold_every_document(spark):
    described = tokenizer("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(described)
    table = spark.createDataFrame([*rows(ODD), (3, "again", "own"), (None, "no id", "own")], KIND)
    dictionary = train_dictionary(table, described, 2)
    files = write_archive(table, described, 2, dictionary)
    found = sorted(read_archive(files, dictionary).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    texts = Counter((i, tuple(library.encode(text or "", add_special_tokens=False).ids) + (2,)) for i, text, _ in table.collect())
    assert Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in found) == texts
    assert [row.start for row in found] == [sum(row.n_tokens for row in found[:i]) for i in range(len(found))]
    held = [TokenFile(row.path, dictionary).find(7) for row in files.collect()]
    assert sum(x is not None for x in held) == 1
    with pytest.raises(ValueError, match="another dictionary"):
        TokenFile(files.first().path, b"other")


def test_plain_words_need_only_the_model(monkeypatch):
    described = tokenizer("word_bpe_49k.json").decode()
    library, coder = Tokenizer.from_str(described), WordTokenizer(described)

    def same(text: str) -> bool:
        return np.frombuffer(coder.encode(text, 2), "<u2").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]

    assert same("it's a.. µ ª İ Ÿ x\x85y <|endoftext|>b 12. e\u0301")
    monkeypatch.setattr(coder, "tokenizer", None)
    monkeypatch.setattr(coder, "_by_library", lambda words: [] if not words else pytest.fail(f"not plain: {words}"))
    assert same("Die Straße, Ünïcödé! ÿ aa aa. AA: tokenization; É\n")


def test_trie_links_equal_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(40):
        n = int(draw.integers(0, 60))
        prints = draw.integers(0, 2**63, 4, dtype="u8")[draw.integers(0, 4, n)]
        for _ in range(4):
            prints = prints ^ (np.uint64(1) << draw.integers(0, 64, n).astype("u8"))
        groups = draw.integers(0, 2, n)
        order = np.lexsort((prints, groups))
        groups, prints = groups[order], prints[order]
        want = list(range(n))
        for _ in range(n):
            for i in range(n):
                for j in range(n):
                    if groups[i] == groups[j] and int(prints[i] ^ prints[j]).bit_count() <= 3:
                        want[i] = want[j] = min(want[i], want[j])
        assert trie_links(groups, prints, 3).tolist() == want


def test_full_blocks_lose_no_link(spark):
    prints = [i ^ 1 << 40 + i % 20 for i in range(120)]
    table = spark.createDataFrame([(x,) for x in prints], "print long")
    found = {(row.node, row.component) for row in components(near_links(table, 3, most=10)).collect()}
    assert found == {(row.node, row.component) for row in components(near_links(table, 3)).collect()} and found


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7), (None, 1)], "a long, b long")
    assert {(row.node, row.component) for row in components(links).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (91, 90)}


def test_near_duplicates_keep_one_row_of_each_group(spark):
    base = words(400, 2)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:-1], "other"]), " ".join(words(400, 3)), "", None]
    table = spark.createDataFrame([*rows(texts), (0, texts[0], "own"), (None, texts[3], "own")], KIND)
    close = (simhash(texts[0].encode(), 3) ^ simhash(texts[2].encode(), 3)).bit_count() <= 3
    groups = {(row.doc_id, row.component_id) for row in near_duplicate_groups(table).collect()}
    assert groups == {(0, 0), (1, 0), (2, 0 if close else 2), (3, 3), (4, 4), (5, 4), (None, 3)}
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(row.doc_id for row in kept.collect()) == ([0, 3, 4] if close else [0, 2, 3, 4])


def test_repeated_spans_equal_brute_force(spark):
    shared = words(90, 4)
    texts = [" ".join([*words(50, i), *shared[i * 5:60 + i * 5], *words(9, 50 + i)]) for i in range(5)] + ["a " * 700, " ".join(shared), "b", *ODD]
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(x[i:i + WINDOW]) for x in split for i in range(len(x) - WINDOW + 1))
    want = []
    for i, x in enumerate(split):
        gone = {at + j for at in range(len(x) - WINDOW + 1) if seen[tuple(x[at:at + WINDOW])] > 1 for j in range(WINDOW)}
        want.append((i, len(x), len(gone), b" ".join(word for j, word in enumerate(x) if j not in gone).decode()))
    assert sorted(map(tuple, drop_repeated_spans(spark.createDataFrame(rows(texts), KIND)).collect())) == want


def test_reordered_passages_are_found(spark):
    item = words(40, 5)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [" ".join([*words(20, 6), *item[20:], "between", *item[:20]]), " ".join(item[:20]), *ODD]
    table = spark.createDataFrame(rows(texts), KIND)
    assert [tuple(row) for row in leaks(table, benchmark).collect()] == [(0, 1, 1.0)]
    assert drop_leaking(table, benchmark).count() == len(texts) - 1


def test_sketches_recover_all_differences():
    texts = ["", "One. Two.\nThree", "One. Three", " ".join(f"{word}." for word in words(900, 7))]
    own = [digests(text) for text in texts]
    for i, a in enumerate(own):
        found = differences([a] * len(own), own)
        assert [(set(x), set(y)) for x, y in found] == [(set(a) - set(b), set(b) - set(a)) for b in own]
        assert likeness([a], [own[i]])[0] == 1
    assert differences([], []) == [] and fingerprints([]) == []


def test_stored_fingerprints_are_compared_without_their_texts(spark):
    texts = [("One. Two. Three.", "One. Three. Four."), ("Same.", "Same."), (None, "New."), (None, None),
             ("Old.", " ".join(f"{word}." for word in words(900, 8)))]
    table = spark.createDataFrame([(i, *pair) for i, pair in enumerate(texts)], "id long, a string, b string")
    stored = table.select("id", compare_versions("a", "b").alias("v")).select(
        "id", "v.fingerprint", F.col("v.others")[0].fingerprint.alias("other"))
    found = stored.select("id", compare_fingerprints("fingerprint", "other").alias("d")).select("id", "d.*").orderBy("id").collect()
    assert [row.complete for row in found] == [True, True, True, True, False]
    for (a, b), row in zip(texts[:4], found):
        a, b = (set(digests(text or "").view("i8").tolist()) for text in (a, b))
        assert (set(row.only_first), set(row.only_second)) == (a - b, b - a)


def test_surrogates_keep_format_and_identity(spark):
    # all persons, numbers and secrets are made up for this test
    texts = ["Mr. John Smith, +1 (743) 555-3824, jo.smith@example.com", "Mrs. Anna Smith; password=e0b9ed9cc999 10.2.3.44",
             "jo.smith@example.com and 4539578763621486", "clean 1.2.3 text of 2024-01-02", *ODD]
    found = replace_personal_data(spark.createDataFrame(rows(texts), KIND), "key")
    assert found.columns == ["doc_id", "text", "row"]
    new = {row.doc_id: row.text for row in found.collect()}
    assert [new[i] for i in range(3, len(texts))] == texts[3:]
    for value in ("John", "Smith", "555-3824", "jo.smith", "Anna", "e0b9ed9cc999", "10.2.3.44", "4539578763621486"):
        assert not any(value in new[i] for i in range(3))
    assert new[0].split()[-1] == new[2].split()[0] and new[0].split(",")[0].split()[2] == new[1].split(";")[0].split()[2]


def test_names_of_all_forms_are_replaced_at_each_mention(spark):
    # all persons are made up for this test
    texts = ["Mr John Smith came. Later Smith's dog and SMITH left.\nSmith", "Mr McDonald, Herr von Braun, Mr O'Brien; O'Brien", "Mr J. Smith met Mr SMITH",
             "M. Dupont saw it", "Smith alone"]
    found = replace_personal_data(spark.createDataFrame(rows(texts), KIND), "key")
    new = {row.doc_id: row.text for row in found.collect()}
    assert new[4] == texts[4]
    for name in ("John", "smith", "donald", "braun", "brien", "j. ", "dupont"):
        assert not any(name.lower() in new[i].lower() for i in range(4)), (name, new)
    other = new[0].split()[-1]
    given = new[0].split()[1]
    assert new[0] == f"Mr {given} {other} came. Later {other}'s dog and {other.upper()} left.\n{other}"
    assert new[2].split()[2:] == [other, "met", "Mr", other.upper()]
    assert new[1].split()[2:4] == ["Herr", "von"] and new[1].split()[-1] == new[1].split()[-2].strip(";")
    assert new[3].startswith("M. ") and new[3].endswith(" saw it")


def test_classifiers_on_documents_kept_back(spark):
    # insults and junk are made up for this test, some of them disguised
    texts = [" ".join([*words(30, i), *(["you", "moron", "m0r0n"] if i % 4 == 0 else [])]) for i in range(400)]
    texts = [text.upper() + " !!! !!!" if i % 5 == 0 else text for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows(texts), KIND)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 5 > 0)) for i in range(400)], "doc_id long, toxic int, quality int")
    toxic, good = train_toxicity(table, labels), train_quality(table, labels)
    scored = table.where(held_out()).select("doc_id", toxicity("text", toxic).alias("toxic"), quality("text", good).alias("good")).collect()
    assert np.mean([(row.toxic >= THRESHOLD) == (row.doc_id % 4 == 0) for row in scored]) > 0.95
    assert np.mean([(row.good >= 0.5) == (row.doc_id % 5 > 0) for row in scored]) > 0.95
    odd = spark.createDataFrame(rows(ODD), KIND)
    assert drop_toxic(odd, toxic).count() == len(ODD)
    assert all(0 <= row[0] <= 1 for row in odd.select(quality("text", good)).collect())


@pytest.fixture(scope="module")
def insults(spark):
    """A model of texts in which one insult, made up for the tests, marks the toxic ones."""
    texts = [" ".join(["such a man", *words(30, i), *(["you idiot"] if i % 4 == 0 else ["you are here"])]) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    return train_toxicity(spark.createDataFrame(rows(texts), KIND), labels)


def test_spaced_out_insults_after_short_words_are_found(insults):
    # the disguised insults are made up for this test
    reader = Reader(insults)
    assert reader.restore("such a i d i o t man") == "such a idiot man"
    assert reader.restore("y o u i d 1 o t") == reader.restore("y.o.u.i.d.i.o.t") == "you idiot"
    assert reader.restore("1 2 3 4 5") == "12345"
    assert min(map(reader.score, ("such a i d i o t man", "y o u i d i o t"))) >= THRESHOLD > reader.score("y o u a r e h e r e")


def test_insults_stretched_at_length_are_found(insults):
    # the stretched insults are made up for this test
    reader = Reader(insults)
    for text in ("i" + "d" * 45 + "iot", "i" * 5_000 + "diot", " ".join("i" + "d" * 45 + "iot")):
        assert reader.restore(text) == "idiot" and reader.score(text) >= THRESHOLD


def test_word_vectors_count_unlabelled_documents(spark):
    table = spark.createDataFrame(rows(["some labelled text", "alpha beta gamma delta", None]), KIND)
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    index = random_vectors().astype(float)
    alpha, beta, gamma = (index[_word(word)] for word in ("alpha", "beta", "gamma"))
    want = alpha * 0.5 + beta + gamma
    assert np.allclose(train_quality(table, labels).vectors[_word("alpha")], want / np.linalg.norm(want), atol=1e-6)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], KIND)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    described = tokenizer("word_bpe_49k.json").decode()
    for result in (near_duplicate_groups(none), drop_near_duplicates(none), drop_repeated_spans(none), leaks(none, items),
                   drop_leaking(none, items), replace_personal_data(none, "key"), drop_toxic(none, train_toxicity(none, labels)),
                   none.select(quality("text", train_quality(none, labels))), read_archive(write_archive(none, described, 2, b""), b"")):
        assert result.count() == 0
