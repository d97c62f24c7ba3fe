"""Main text of small pages."""

import pytest

from txnsentry.llm.html_blocks import main_text, train_tree

STORY = "The harbour was quiet when the first boats came in, and nobody on the pier had slept that night."
OTHER = "This short note is no part of the story and stands here in every page of the site."


@pytest.fixture(scope="module")
def tree():
    return train_tree()


@pytest.mark.parametrize("page", [
    '<article class="post category-social tag-search"><p>{}</p></article>',
    '<article class="post has-sidebar" id="comment"><p>{}</p></article>',
    '<div class="content-with-sidebar"><article><p>{}</p></article></div>',
    '<div class="content-sidebar"><article><p>{}</p></article></div>',
    '<div class="menu-closed"><div><main class="search"><p>{}</p></main></div></div>',
    '<div class="post category-social"><p>{}</p></div>',
])
def test_names_of_articles_and_layouts_keep_the_text(tree, page):
    assert main_text(page.format(STORY), tree) == STORY


@pytest.mark.parametrize("mark", [
    'class="ad"', 'class="sidebar-left"', 'class="site-footer"', 'id="main-menu"', 'class="box post-comments"', 'class="cookie-banner"'])
def test_named_parts_beside_and_inside_an_article_are_left_out(tree, mark):
    part = f"<div {mark}><p>{OTHER}</p></div>"
    assert main_text(f"{part}<article><p>{STORY}</p>{part}</article>{part}", tree) == STORY


def test_comments_are_no_articles_of_their_own(tree):
    page = f'<article><p>{STORY}</p></article><div class="comments-area"><article class="comment-body"><p>{OTHER}</p></article></div>'
    assert main_text(page, tree) == STORY


def test_linked_text_of_an_article_stays_but_not_its_menus(tree):
    entries = ["Tide tables", "Boats", "The old pier", "Maps"]
    links = "<ul>" + "".join(f'<li><a href="/{i}">{entry}</a></li>' for i, entry in enumerate(entries)) + "</ul>"
    linked = " ".join([STORY] * 3)
    page = f'<article><h2>Further reading</h2><p><a href="/all">{linked}</a></p><p>See also</p>{links}<nav>{links}</nav><div class="menu">{links}</div></article>'
    assert main_text(page, tree).split("\n") == ["Further reading", linked, "See also", *entries]


@pytest.mark.parametrize("opening", ['section id="discussion"', 'section id="related-work"', 'div class="story-search"', 'section class="related-work"'])
def test_sections_about_such_subjects_stay(tree, opening):
    closing = opening.split()[0]
    assert main_text(f"<article><p>{STORY}</p><{opening}><h2>More</h2><p>{STORY}</p></{closing}></article>", tree).split("\n") == [STORY, "More", STORY]


@pytest.mark.parametrize("name", ["comment", "comment-body", "depth-1 comment even"])
def test_comments_marked_as_articles_are_left_out(tree, name):
    comment = f'<article class="{name}"><p>{OTHER}</p></article>'
    assert main_text(f"<article><p>{STORY}</p>{comment}</article>{comment}", tree) == STORY


def test_pages_without_an_article_keep_short_text(tree):
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
    assert main_text("Hello world", tree) == "Hello world"
    page = f"<body>{menu}<h1>Night at sea</h1><p>{STORY}</p><p>Silence.</p><p>{STORY}</p><footer>All rights reserved</footer></body>"
    assert main_text(page, tree).split("\n") == ["Night at sea", STORY, "Silence.", STORY]
