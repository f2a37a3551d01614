"""Pages whose wrappers carry names like those of parts beside the main text."""

import pytest

from sensor_warehouse.llm.main_text import main_text, read_page


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><p>Story</p></div>',
    '<article class="post category-social tag-search"><p>Story</p></article>',
    '<article class="notice"><p>Story</p></article>',
    '<main id="search"><p>Story</p></main>',
    '<div class="widget"><article><p>Story</p></article></div>',
    '<article><p>Story</p></article><section class="comments"><article><p>First!</p></article></section>',
    '<main><article><p>Story</p><div class="comment-list"><article>First!</article></div></article></main>',
    '<div><p>Story</p></div><div class="site-footer">Imprint</div><div class="big ad">Buy</div>',
])
def test_story_stays_and_parts_beside_it_go(page):
    assert main_text(read_page(f"<body>{page}</body>")) == "Story"
