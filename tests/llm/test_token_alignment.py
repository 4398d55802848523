import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from groundtrack.llm import token_alignment
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return file.read(), model.read()


def plain_alignment(texts, models):
    """Every text encoded whole, groups closed token by token, links listed one by one."""
    a, b = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    byte = token_alignment.byte_characters()
    found, counts = [], Counter()
    for text in texts:
        left = [(i, len(a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        right = [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)] if text else []
        if "▁" in (text or ""):
            left = right = []
        else:
            assert bytes(byte[c] for i, _ in left for c in a.id_to_token(i)).decode() == (f" {text}" if text else "")
        common = set(np.cumsum([n for _, n in left])) & set(np.cumsum([n for _, n in right]))
        groups = []
        for side, tokens in enumerate((left, right)):
            end, number = 0, 0
            for token, size in tokens:
                if number == len(groups):
                    groups.append(([], []))
                groups[number][side].append(token)
                end += size
                number += end in common
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        digest = hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest()
        found.append((len(left), len(right), len(groups), links, digest if groups else ""))
        counts.update(set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(*sizes, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), digest)
            for *sizes, links, digest in found]


def test_alignment_equals_whole_texts(spark, odd_documents, no_documents, models):
    # Made-up texts: markers of special tokens, runs of one character, other scripts and all kinds of white space.
    texts = ["a <|endoftext|> </s> b", "a" * 3000, "=" * 777 + " \n\n x", "日本語のテキスト и русский 🛰️🛰️ é", " lead\ttab\r\n  nb \x1c odd\x85 end \n",
             "tion internationalization don't 12345,678.90", "\n", " ", "one two\nthree", "one two\nthree"]
    rows = list(enumerate(texts)) + [(x["doc_id"] + 100 if x["doc_id"] is not None else None, x["text"]) for x in odd_documents.collect()]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = Counter((i, *figures) for (i, _), figures in zip(rows, plain_alignment([x for _, x in rows], models)))
    # With room for 50 pairs, nearly all are looked up by the join.
    for shared_pairs in (token_alignment.SHARED_PAIRS, 50, 0):
        assert Counter(map(tuple, token_alignment.align_documents(documents, *models, shared_pairs).collect())) == wanted
    assert token_alignment.align_documents(odd_documents, *models).count() == odd_documents.count()
    assert token_alignment.align_documents(no_documents, *models).count() == 0


def test_groups_break_where_no_token_reaches_over():
    a, b = token_alignment.overlap_groups(*map(np.array, ([0, 2, 5, 6], [2, 5, 6, 9], [0, 3, 5, 6, 7], [3, 5, 6, 7, 9])))
    assert (a.tolist(), b.tolist()) == ([0, 0, 1, 2], [0, 0, 1, 2, 2])
