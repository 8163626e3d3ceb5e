"""Extract the main content from a page outline by removing site template blocks and boilerplate."""

import itertools
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from chartverse.llm.page_outline import (
    ARTICLE,
    FURNITURE,
    LAYOUT,
    PROSE,
    SUSPECT,
    Element,
    Outline,
)

# Lists and layout elements above this link density are treated as menus. Paragraphs are exempt.
_MENU_LINK_DENSITY = 0.75
# Maximum number of byline and summary characters that can accompany a title without counting as the article body.
_MAX_LEAD = 400
_LIST_TAGS = {"dl", "ol", "table", "ul"}


def _mark_descendant_blocks(page: Outline, root_mask: Iterable[bool]) -> list[bool]:
    """Return a mask of the blocks that descend from any element flagged in `root_mask`."""
    in_subtree = list(root_mask)
    for idx, element in enumerate(page.elements):
        in_subtree[idx] |= in_subtree[element.parent]
    return [in_subtree[block.owner] for block in page.blocks]


def _sums(page: Outline, block_values: Iterable[float]) -> list[float]:
    """Sum the per-block values over each element's subtree."""
    prefix_sums = [0, *itertools.accumulate(block_values)]
    return [
        prefix_sums[element.end] - prefix_sums[element.first]
        for element in page.elements
    ]


def _sizes(page: Outline, excluded: list[bool]) -> list[int]:
    """Return the number of non-link characters in each block, or 0 for `excluded` blocks."""
    return [
        0 if is_excluded else len(block.text) - block.linked
        for block, is_excluded in zip(page.blocks, excluded)
    ]


def _find_article_ancestors(page: Outline) -> set[int]:
    """Return the ancestors of the article element that contains a title and most of the page's text."""
    blocks, elements = page
    sizes = _sums(page, _sizes(page, [False] * len(blocks)))
    n_titles = _sums(page, (elements[block.owner].tag == "h1" for block in blocks))
    # Elements holding more than half of the text are necessarily nested, and are ordered outermost first.
    dominant = [idx for idx, size in enumerate(sizes) if 2 * size > sizes[0]]
    article_idx = max(
        (idx for idx in dominant if elements[idx].role == ARTICLE and n_titles[idx]),
        default=0,
    )
    return {idx for idx in dominant if idx < article_idx}


def _mark_boilerplate(page: Outline, exempt: Collection[int] = ()) -> list[bool]:
    """Return a mask of the blocks that the markup identifies as boilerplate, treating `exempt` elements as layout.

    A suspect element that contains the title and most of the text is a wrapper rather than boilerplate. So is any
    ancestor of the page's only article, such as an unclosed menu.
    """
    roles = [
        LAYOUT if idx in exempt else element.role
        for idx, element in enumerate(page.elements)
    ]
    excluded = _mark_descendant_blocks(page, (role == FURNITURE for role in roles))
    article_mask = _mark_descendant_blocks(
        page,
        (element.role == ARTICLE or element.tag == "h1" for element in page.elements),
    )
    sizes = _sums(page, _sizes(page, excluded))
    article_counts = _sums(
        page,
        (
            in_article > is_excluded
            for in_article, is_excluded in zip(article_mask, excluded)
        ),
    )
    if (
        not article_counts[0]
        and not exempt
        and (wrappers := _find_article_ancestors(page))
    ):
        return _mark_boilerplate(page, wrappers)
    wrapper_mask = (
        2 * size > sizes[0] and 0 < count == article_counts[0]
        for size, count in zip(sizes, article_counts)
    )
    return _mark_descendant_blocks(
        page,
        (
            role == FURNITURE or (role == SUSPECT and not is_wrapper)
            for role, is_wrapper in zip(roles, wrapper_mask)
        ),
    )


def _find_containers(page: Outline) -> list[int]:
    """Return each element's nearest ancestor-or-self that is a table cell or a non-prose element."""
    containers = []
    for idx, element in enumerate(page.elements):
        containers.append(
            containers[element.parent]
            if element.role == PROSE and element.tag != "td"
            else idx
        )
    return containers


class _Article:
    """The location of a page's article: the block range [`start`, `end`) and its constituent elements, `parts`.

    A block's weight is its non-link text length, discounted by how often it recurs across the site.
    """

    def __init__(self, page: Outline, frequencies: Mapping[int, float]):
        self.page, (blocks, elements), self.furniture = (
            page,
            page,
            _mark_boilerplate(page),
        )
        self.shares = [frequencies.get(element.digest, 0.0) for element in elements]
        self.sizes = _sizes(page, self.furniture)
        self.frames = _find_containers(page)
        self.weights = [
            size * (1 - self.shares[block.owner])
            for block, size in zip(blocks, self.sizes)
        ]
        self.totals = _sums(page, self.weights)
        is_title = [
            elements[block.owner].tag == "h1" and weight > 0
            for block, weight in zip(blocks, self.weights)
        ]
        self.titles = list(itertools.compress(itertools.count(), is_title))
        self.n_titles = _sums(page, is_title)

        best = self._marked()
        if elements[best].role != ARTICLE or elements[best].tag == "main":
            best = self._heaviest_in(best)
        same_path = [
            idx
            for idx, element in enumerate(elements)
            if element.path == elements[best].path
        ]
        # An element that contains the title is the whole article, unless it is one of several sections.
        is_complete = self.n_titles[best] and elements[best].tag != "section"
        self.parts = [
            elements[idx] for idx in same_path if self.n_titles[idx] or not is_complete
        ]
        self.core, self.end = elements[best], self.parts[-1].end
        self.start = min(
            [
                self.parts[0].first,
                *[title for title in self.titles if title < self.end][-1:],
            ]
        )
        parent = self.parts[-1].parent
        while (
            self.end < elements[parent].end
            and not is_complete
            and self._holder(self.end) == parent > 0
        ):
            self.end += 1

    def _marked(self) -> int:
        """Return the innermost element marked up as the article, ranked by title then weight, or the page root."""
        elements = self.page.elements
        content_counts = _sums(
            self.page, (not is_boilerplate for is_boilerplate in self.furniture)
        )
        candidates = [
            idx
            for idx, element in enumerate(elements)
            if element.role == ARTICLE and content_counts[idx]
        ]
        best = max(
            candidates,
            key=lambda idx: (self.n_titles[idx] > 0, self.totals[idx]),
            default=0,
        )
        for idx in candidates:
            if idx > best and elements[idx].end <= elements[best].end:
                has_all_titles = self.n_titles[idx] == self.n_titles[best]
                n_titles = self.n_titles[best]
                best = (
                    idx
                    if has_all_titles
                    and (n_titles or 2 * self.totals[idx] > self.totals[best])
                    else best
                )
        return best

    def _holder(self, block_idx: int) -> int:
        """Return the index of the container in which the block is a paragraph."""
        owner_idx = self.page.blocks[block_idx].owner
        owner = self.page.elements[owner_idx]
        return self.frames[
            (
                owner.parent
                if owner.role == PROSE or owner.end - owner.first == 1
                else owner_idx
            )
        ]

    def _held(self, block_indices: Iterable[int]) -> dict[int, list[float]]:
        """Group the nonzero weights of the given blocks by container."""
        weights_by_container = defaultdict(list)
        for block_idx in filter(self.weights.__getitem__, block_indices):
            weights_by_container[self._holder(block_idx)].append(
                self.weights[block_idx]
            )
        return weights_by_container

    def _heaviest_in(self, root: int) -> int:
        """Return the container with the highest total paragraph weight within `root`.

        If there is a title, only the paragraphs after it count, preferably those outside template widgets.
        """
        elements = self.page.elements
        block_indices = range(elements[root].first, elements[root].end)
        if (
            title := next((idx for idx in self.titles if idx in block_indices), None)
        ) is not None:
            ancestor = self.page.blocks[title].owner
            while (
                ancestor > root
                and self.totals[ancestor] <= self.weights[title] + _MAX_LEAD
            ):
                ancestor = elements[ancestor].parent
            in_widget = _mark_descendant_blocks(
                self.page, map(self._is_box, range(len(elements)))
            )
            block_indices = range(title + 1, elements[ancestor].end)
            block_indices = [
                idx for idx in block_indices if self.weights[idx] and not in_widget[idx]
            ] or block_indices
        weights_by_container = self._held(block_indices)
        return max(
            weights_by_container,
            key=lambda container: sum(weights_by_container[container]),
            default=root,
        )

    def _is_box(self, element_idx: int) -> bool:
        """Return whether an element is a template widget: a recurring label followed by arbitrary content."""
        (blocks, elements), element = self.page, self.page.elements[element_idx]
        is_container = element.tag == "td" or (
            element.role == LAYOUT and element.tag not in ("", "section")
        )
        if (
            not is_container
            or element.first == element.end
            or self.n_titles[element_idx]
        ):
            return False
        label_idx = blocks[element.first].owner
        return (
            elements[label_idx].parent == element_idx and 2 * self.shares[label_idx] > 1
        )

    def _holds_core(self, element: Element) -> bool:
        return element.first <= self.core.first and self.core.end <= element.end

    def template(self, prose_threshold: float) -> list[bool]:
        """Return a mask of the blocks in recurring subtrees and in the widgets those subtrees label."""
        (blocks, elements), article_range = self.page, range(
            self.parts[0].first, self.end
        )
        total_weight = sum(self.weights[i] for i in article_range)
        top_block = max(article_range, key=self.weights.__getitem__, default=None)
        paragraph_path = (
            None if top_block is None else elements[blocks[top_block].owner].path
        )
        # A container with several paragraphs and most of the article's weight is the body, regardless of its label.
        body_containers = [
            container
            for container, weights in self._held(article_range).items()
            if weights[1:] and 2 * sum(weights) > total_weight
        ]
        # If most of an article element's text recurs, the pages are near-duplicates and the text is not template.
        if self.core.role == ARTICLE and 2 * total_weight < sum(
            self.sizes[i] for i in article_range
        ):
            prose_threshold = float("inf")

        def is_template(idx: int, element: Element) -> bool:
            if (
                self._is_box(idx)
                and idx not in body_containers
                and not self._holds_core(element)
            ):
                return True
            is_prose = self.start <= element.first < self.end and (
                element.role == PROSE or element.path == paragraph_path
            )
            if (
                is_prose
                or 2 * self.totals[idx] > total_weight
                or self._holds_core(element)
            ):
                return self.shares[idx] >= prose_threshold
            return self.shares[idx] > 0

        return _mark_descendant_blocks(
            self.page, itertools.starmap(is_template, enumerate(elements))
        )

    def menus(self) -> list[bool]:
        """Return a mask of the blocks in lists and layout elements with a high link density."""
        link_lengths = _sums(self.page, (block.linked for block in self.page.blocks))
        text_lengths = _sums(self.page, (len(block.text) for block in self.page.blocks))
        candidate_mask = (
            (element.role == LAYOUT or element.tag in _LIST_TAGS)
            and not self._holds_core(element)
            for element in self.page.elements
        )
        return _mark_descendant_blocks(
            self.page,
            (
                is_candidate and link_len > _MENU_LINK_DENSITY * text_len
                for is_candidate, link_len, text_len in zip(
                    candidate_mask, link_lengths, text_lengths
                )
            ),
        )


def extract_page_text(
    page: Outline, frequencies: Mapping[int, float], prose_threshold: float
) -> tuple[str, int]:
    """Return the page's main text and its number of template blocks.

    `frequencies` maps the hash of each recurring subtree to its relative frequency across the site. Prose inside
    the article counts as template only if its frequency is at least `prose_threshold`.
    """
    article = _Article(page, frequencies)
    template_mask = article.template(prose_threshold)
    menu_mask = article.menus()
    content_indices = (
        i
        for i in range(article.start, article.end)
        if not (template_mask[i] or article.furniture[i] or menu_mask[i])
    )
    return "\n\n".join(page.blocks[idx].text for idx in content_indices), sum(
        template_mask
    )
