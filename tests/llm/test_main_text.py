"""Main text: marginals against enumeration, inline parts, and malformed pages of a megabyte."""

from __future__ import annotations

import time
from itertools import product

import numpy as np
import pytest

from labcube.llm import main_text


@pytest.fixture(scope="module")
def model():
    side = '<div class="menu"><a href="/">Home</a></div>'
    return main_text.Model.trained(
        [f"<html><body>{side}<article><h1>T{i}</h1><p>Story number {i}, told at length.</p></article><footer>About</footer>" for i in range(50)])


def test_marginals_equal_enumeration(model):
    pages = [*map(main_text.parse, [
        "<div class=menu><ul><li><a>x</a></ul></div><main><p>long text here</p><p>more</p></main>", "plain", "<ul><li>a<li>b<ul><li>c</ul></ul>"])]
    for page, found in zip(pages, model.marginals(pages)):
        weights = [sum(model.weights.get(f, 0.0) for f in seen) for seen in main_text.features(page)]
        total, content = 0.0, np.zeros(len(weights))
        for states in product((0, 1), repeat=len(weights)):
            p = np.exp(model.root[states[0]] + sum(w * s for w, s in zip(weights, states))
                       + sum(model.between[states[up], s] for up, s in zip(page.parent[1:], states[1:])))
            total, content = total + p, content + p * np.array(states)
        assert len(weights) > 0 and np.allclose(found, content / total)


@pytest.mark.parametrize("html,text", [
    ("<p title=it's>Alpha beta</p><p>don't stop</p>", "Alpha beta\ndon't stop"),
    ("<p>Let <math><mi>x</mi></math> be a <object>number</object></p>", "Let x be a number"),
    ("<p>One <svg><path d='M0'/></svg>line <script>var a = '</p>';</script>only</p>", "One line only"),
    ('<p data-a="1 > 0" b=\'"\'>kept</p>', "kept"),
    ("<p>1 < 2 and a<b", "1 < 2 and a<b"),
    ("<p>before<!-- never closed <p>hidden", "before"),
])
def test_whole_text_of_blocks(model, html, text):
    assert model.main_texts([f"<main>{html}"]) == [text]


@pytest.mark.parametrize("piece", ["<a ", '<a x="', "<a x='>", '<a x=">"', "<blockquote>", "<!", "</div>", "<li><blockquote>", "<script>", "&", "<p>"])
def test_malformed_megabyte_takes_seconds(model, piece):
    # Deliberately malformed: one piece of markup over and over.
    start = time.process_time()
    model.main_texts(["<main><p>text</p>" + piece * (1_000_000 // len(piece))])
    assert time.process_time() - start < 20
