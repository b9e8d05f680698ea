"""Reading pages into blocks, and the chain's choice of states, on pages made up for the tests."""

import time
from itertools import product

import numpy as np
import pytest

from epiflow.llm.html_extract import BlockChain, block_features, fit_chain, read_blocks
from epiflow.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def chain():
    return fit_chain(labelled_pages())


@pytest.mark.parametrize("page, text", [
    ("<article><p>Formula <math><mi>x</mi><mo>=</mo><mn>2</mn></math> stands here in the text.</p></article>", "Formula x=2 stands here in the text."),
    ("<head><title>t</title><meta a><article><p>The head stays open, and this is the text.</p></article>", "The head stays open, and this is the text."),
    ("<article><div class=\"x\"\"><p title=it's>A paragraph with stray quotes, as people write them.</p></div></article>",
     "A paragraph with stray quotes, as people write them."),
    ("<article><p>If 3 < 5 and 5 > 3 then all is <!-- not --> well<?x?> here.</p></article><div", "If 3 < 5 and 5 > 3 then all is well here."),
    ("<article><p>A link that <a href=/x>stays open in the text.<p>And the paragraph after it, with more words.</article>",
     "A link that stays open in the text.\nAnd the paragraph after it, with more words."),
])
def test_odd_pages(chain, page, text):
    assert chain.text(page) == text


def test_work_grows_with_the_length_only(chain):
    many = 100_000
    pages = ["<div>x" * many, "".join(f"<div class=c{'abcdefghij'[k % 10] * (k % 97 + 1)}>x" for k in range(many // 10)), "<a " * many, "<" * many, '<a x=">" ' * many,
             "<i>" * many + "</b>" * many, "<p title='" * many, "</p>" * many + "<b><div>" * many + "</b>" * many, "<!--" * many, "<script>" * many, "&" * many]
    start = time.process_time()
    for page in pages:
        chain.text(page)
    assert time.process_time() - start < 60  # a second or so each; hours if it grew with the square


def test_states_against_all_sequences():
    rng = np.random.default_rng(3)
    page = "<nav><a href=/>Menu</a></nav><main><h1>Title</h1><p>One two three.</p><ul><li>a</li><li>b</li></ul></main><footer>c</footer>"
    blocks = read_blocks(page)
    features = {f for block in blocks for f in block_features(block)}
    for _ in range(30):
        chain = BlockChain({f: tuple(rng.normal(size=2)) for f in features}, rng.normal(size=2), rng.normal(size=(2, 2)) * 2)
        score = lambda states: chain.start[states[0]] + sum(chain.step[a, b] for a, b in zip(states, states[1:])) + sum(
            chain.weights[f][state] for state, block in zip(states, blocks) for f in block_features(block))
        # Blocks with equal features leave ties, so the scores are compared.
        assert np.isclose(score(list(map(int, chain.main(blocks)))), max(map(score, product((0, 1), repeat=len(blocks)))))
