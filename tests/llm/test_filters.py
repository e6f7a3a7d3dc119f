"""Language, toxicity and quality filters on small texts made up for the test."""

import math
import random
from collections import Counter
from itertools import combinations

from sagebrush.llm.languages import identify_languages, learn_languages
from sagebrush.llm.quality import Page, apply_rules
from sagebrush.llm.toxicity import (cut_words, landmark_weights, score_toxicity, train_toxicity, weight_table,
                                    word_decisions)

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ren"], "bb": ["sch", "vor", "zan", "eut", "gli"]}


def made_text(pick, lang, words=60):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(2, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    pick = random.Random(1)
    rows = [(i, made_text(pick, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    learned = learn_languages(spark.createDataFrame(rows + [(900, None, "aa"), (901, "x", None)],
                                                    "doc_id long, text string, lang string"))
    asked = [(i, made_text(pick, lang, 12), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 !?", "und")]
    df = spark.createDataFrame(asked + odd, "doc_id long, text string, key string")
    found = {r.doc_id: r for r in identify_languages(df, learned).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].lang_score <= 1 for i, _, lang in asked + odd)


def test_toxicity_tolerates_inserted_characters(spark):
    pick = random.Random(2)

    def text(toxic):
        words = made_text(pick, "aa").split()
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["grumblix", "snorfel"]))
        return " ".join(words)

    rows = [(i, text(i % 2), i % 2) for i in range(300)] + [(900, None, 1), (901, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"))
    asked = [(i, text(i % 2)) for i in range(60)] + [(61, "ka g.r.u.m.b.l.i.x lo"), (63, "s n o r f e l"), (62, None), (64, "")]
    found = {r.doc_id: r.toxicity for r in score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert all((found[i] >= 0.3) == bool(i % 2) for i, _ in asked)


def test_insults_with_letters_between_share_subsequences():
    def shared(one, other):
        slots, marks = landmark_weights([one])
        return word_decisions(cut_words([other]), weight_table(slots, marks[0]))[0]

    # Made-up words; two letters are put between those of the first.
    assert shared("abcd", "axbycd") > 0 and shared("abcd", "axxbcd") > 0 and shared("abcd", "efgh") == 0


def test_kernel_equals_a_plain_count_of_common_subsequences():
    def subsequences(word):  # five letters with at most two skipped, each of which halves the weight
        found = Counter()
        for places in combinations(range(len(word)), 5):
            skipped = places[-1] - places[0] - 4
            if skipped <= 2:
                found["".join(word[place] for place in places)] += 0.5 ** skipped
        return found

    pick = random.Random(4)
    for _ in range(40):
        one, other = ("".join(pick.choices("abc", k=pick.randint(3, 12))) for _ in range(2))
        left, right = subsequences(" " + one), subsequences(" " + other)
        expected = (sum(left[key] * right[key] for key in left)
                    / math.sqrt((len(one) + 5) * (len(other) + 5)))
        found = 0.0
        if left:
            slots, marks = landmark_weights([one])
            found = word_decisions(cut_words([other]), weight_table(slots, marks[0]))[0]
        assert math.isclose(found, expected, rel_tol=1e-4, abs_tol=1e-6)


def test_toxicity_of_odd_rows(spark):
    texts = ["ka lo mi grumblix tu", "ka lo mi tu ren"]  # the insult is made up
    pick = random.Random(7)
    rows = [(i, f"{made_text(pick, 'aa', 9)} {texts[i % 2]}.", 1 - i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"))
    long = "ka lo mi tu ren " * 20_000
    odd = [(1, texts[0], 0.0, "x"), (1, texts[0], 0.0, "x"), (2, long, 0.0, None), (None, None, None, None)]
    asked = spark.createDataFrame(odd, "doc_id long, text string, toxicity double, key string")
    found = [(r.doc_id, r.toxicity >= 0.3) for r in score_toxicity(asked, model).collect()]
    assert sorted(found, key=str) == [(1, True), (1, True), (2, False), (None, False)]
    assert score_toxicity(asked.limit(0), model).count() == 0
    nothing = train_toxicity(df.drop("toxic").limit(0), df.select("doc_id", "toxic").limit(0))
    assert score_toxicity(asked, nothing).where("toxicity < 0.3").count() == 4


def test_quality_measures_equal_a_plain_count(spark):
    pick = random.Random(3)
    texts = [made_text(pick, "bb", pick.randint(0, 40)) for _ in range(30)]
    texts += [t + "\n" + t + "\n\n# | é" for t in texts[:15]] + ["a " * 30, "", " \n"]
    for text in texts:
        words = text.split()
        count = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if count[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        page = Page(text)
        assert (page.n_words, page.n_repeat_words) == (len(words), len(repeated))
        assert page.word_chars == sum(map(len, words)) and page.n_symbols == text.count("#") + text.count("|")
    df = spark.createDataFrame([(1, None, True), (2, texts[0] * 3, None), (2, texts[0] * 3, None)], "doc_id long, text string, kept boolean")
    rows = apply_rules(df).collect()
    assert len(rows) == 3 and [r.kept for r in rows if r.doc_id == 1] == [False]
    assert apply_rules(df.limit(0)).count() == 0
