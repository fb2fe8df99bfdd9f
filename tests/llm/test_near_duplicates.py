"""Near duplicates against all pairs of brute-force sets."""

import random
import re

from shoplake.llm import near_duplicates as nd
from tests.llm.rows import ODD, documents, saved


def plain_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    k = min(words, len(found))
    return {tuple(found[i: i + k]) for i in range(len(found) - k + 1)} if found else set()


def plain_groups(rows, words, percent):
    sets = [plain_set(t, words) for _, t in rows]
    label = [i for i, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label)}


def corpus(seed=7):
    """Made-up texts: a large group with one to nine words changed, small groups, copies, and texts on their own."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7)))
    text = lambda n: [word() for _ in range(n)]

    def edited(base, n):
        out = list(base)
        for _ in range(n):
            out[draw.randrange(len(out))] = word()
        return out

    base = text(150)
    texts = [base] + [edited(base, draw.randint(0, 9)) for _ in range(150)]
    for _ in range(60):
        own = text(draw.randint(30, 200))
        texts += [own] + [edited(own, draw.randint(0, 4)) for _ in range(draw.randint(0, 3))]
    draw.shuffle(texts)
    return [(10 + i, " ".join(t)) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark, tmp_path):
    rows = corpus() + [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE Two"), (6, "é ß one"), (7, "É ß one")]
    got = nd.near_duplicate_report(spark, saved(documents(spark, rows), tmp_path)).collect()
    want = plain_groups(rows, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def template_crowd(seed=3):
    """Made-up texts from one template that is not among them: pairs agree to 85 %, all others to less.

    Each text has five words changed, at the points of a line in a plane of 17 by 17, as two lines share one point at most.
    """
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(9))
    template = [word() for _ in range(300)]
    texts = []
    for start in range(17):
        for slope in range(16):
            if slope % 2 == 0:
                same = word()
            text = list(template)
            for k in range(5):
                text[3 + 3 * (17 * k + (start + slope * k) % 17)] = word() if k else same
            texts.append(text)
    draw.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def test_no_link_is_lost_in_a_crowd_without_a_centre(spark, tmp_path):
    rows = template_crowd()
    got = nd.near_duplicate_report(spark, saved(documents(spark, rows), tmp_path)).collect()
    want = plain_groups(rows, 3, 85)
    assert len({c for _, c in want.values()}) == len(rows) / 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_one_document_of_each_group_stays(spark):
    rows = corpus(8)
    kept = nd.drop_near_duplicates(spark, documents(spark, rows).selectExpr("*", "1 as group_key"))
    want = plain_groups(rows, 5, 80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)
    assert kept.columns[-1] == "group_key"


def test_odd_rows_and_empty_table(spark, tmp_path):
    kept = nd.drop_near_duplicates(spark, documents(spark, ODD))
    assert kept.count() == len(ODD) - 1  # the row given twice
    assert nd.drop_near_duplicates(spark, documents(spark, [])).count() == 0
