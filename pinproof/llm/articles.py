"""Article extraction from a page's text blocks, based on the wrapper slots they map to.

The wrapper distinguishes body text, which varies across pages, from template text and link lists.
Boilerplate is detected from markup. A class or id is only a hint: when the name is ambiguous, body
text takes precedence. Extraction does not depend on nesting depth, section length, or the number
of pages that share a template.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

from pinproof.llm import wrappers
from pinproof.llm.html_tokens import TEXT, Term, parse, walk

# Boilerplate tags and roles, boilerplate keywords in class and id names, ambiguous keywords that
# also have other meanings, and neutral keywords that only describe layout.
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "menu",
    "nav",
    "select",
}
_BOILERPLATE_ROLES = {"complementary", "contentinfo", "hidden"}
_BOILERPLATE_KEYWORDS = (
    "ads?|advert[a-z]*+|breadcrumbs?|comments?|footer|masthead|nav|navbar|navigation|newsletter"
    "|pagination|popup|promo|replies|sidebar|sponsor[a-z]*+|subscribe|widgets?"
)
_AMBIGUOUS_KEYWORDS = "alert|banner|consent|cookies?|foot|menu|modal|notice|related|reply|share|side|social"
_LAYOUT_KEYWORDS = (
    "area|articles?|bar|block|body|bottom|box|buttons?|col|column|container|content|entry|form"
    "|icons?|info|inner|items?|left|links?|list|main|media|message|mobile|news|page|panel|posts?"
    "|primary|right|secondary|section|site|slot|stories|sub|text|this|thread|tools|top|wrap|wrapper"
)
# Avoid slow backtracking on names that could be split into keywords in two ways.
_ANY_BOILERPLATE_KEYWORD = f"(?!navbar|sidebar)(?:{_BOILERPLATE_KEYWORDS}|{_AMBIGUOUS_KEYWORDS})|nav(?=bar)|side(?=bar)"
_EXACT_BOILERPLATE = re.compile(
    rf"#?(?:(?:{_LAYOUT_KEYWORDS})[_-]*+)*(?:{_ANY_BOILERPLATE_KEYWORD})(?:[_-]|{_ANY_BOILERPLATE_KEYWORD}|{_LAYOUT_KEYWORDS})*"
)
_LIKELY_BOILERPLATE = re.compile(rf"(?<![a-z])(?:{_BOILERPLATE_KEYWORDS})(?![a-z])")
_POSSIBLE_BOILERPLATE = re.compile(rf"(?<![a-z])(?:{_AMBIGUOUS_KEYWORDS})(?![a-z])")
_STATE_PREFIXES = ("has-", "no-", "with-")
# Key patterns for boilerplate that may wrap a whole page, and for headers, articles and comments.
_LAYOUT_CONTAINER = re.compile(r"^form\b|[a-z][_-]sidebar")
_HEADER = re.compile(r"(?<![a-z])(?:header|topbar)(?![a-z])|(?<![a-z])head(?![a-z-])")
_ARTICLE = re.compile(r"(?<![^ #])(?:article|articlebody)(?!\S)")
_COMMENT = re.compile("comment|repl[iy]")
# Headings that introduce reader comments or other boilerplate.
_COMMENTS_HEADING = re.compile(
    r"[0-9 ]*(?:(?:readers?'? )?comments?|replies|kommentare?|commentaires?|comentarios?"
    r"|leave a (?:comment|reply))[0-9 ():]*|[0-9]+ responses?",
    re.IGNORECASE,
)
_BOILERPLATE_HEADING = re.compile(
    "(?i)(?:related (?:articles|posts|stories)|advertisement):?"
)

_CONTAINER_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "html",
    "main",
    "section",
    "table",
    "td",
    "tr",
}
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}
_HEADING_TAGS = {"h1", *_SUBHEADING_TAGS}
_LABEL_TAGS = {*_HEADING_TAGS, "caption", "dt", "summary", "th"}
_PROSE_TAGS = {*_LABEL_TAGS, "blockquote", "dd", "figcaption", "li", "p", "pre", "td"}


def extract_article_text(html: str, wrapper: Term | None) -> str:
    """Return a page's main text, one block per line. With no wrapper, induce one from the page."""
    page = parse(html)
    page_wrapper, page_slots = wrappers.induce_page_wrapper(page)
    # If no host or article slot varies, the pages are duplicates and no template can be inferred.
    has_variable_slots = wrapper and any(
        node.key == TEXT and node.digest is None for node in walk(wrapper)
    )
    matched_slots = (
        dict(wrappers.align_slots(page_wrapper, wrapper)) if has_variable_slots else {}
    )
    slots = {block: matched_slots.get(slot, slot) for block, slot in page_slots.items()}
    return "\n".join(
        _ArticleExtractor(page, slots).article()
        or _ArticleExtractor(page, page_slots).article()
    )


class _ArticleExtractor:
    def __init__(self, page: Term, slots: wrappers.Slots):
        self.page, self.slots = page, slots
        self.terms = list(walk(page))
        self.parent = {child: node for node in self.terms for child in node.children}
        self.furniture: set[Term] = set()
        # Possible boilerplate by name. Its body text is kept but not used to locate the article.
        self.doubtful: set[Term] = set()
        self.weigh()
        self.furniture = set(self.find_furniture())
        self.title = self.find_title()
        # The title and its ancestors are never boilerplate, regardless of their names.
        self.furniture -= set(self.lineage(self.title))
        self.weigh()
        if not self.weight[page] and (
            container := next(filter(self.is_frame, self.terms), None)
        ):
            self.furniture.discard(container)
            self.weigh()

    def lineage(self, node: Term | None) -> Iterator[Term]:
        while node is not None:
            yield node
            node = self.parent.get(node)

    def is_template(self, block: Term) -> bool:
        slot = self.slots[block]
        return slot.pages > 1 and slot.digest == wrappers.digest(block)

    def weigh(self) -> None:
        """Compute each node's body text weight: its slots' mean non-link characters per page."""
        self.uses = Counter(self.slots[node] for node in self.terms if node.key == TEXT)
        self.weight = dict.fromkeys(self.terms, 0.0)
        for node in reversed(self.terms[1:]):
            if node.key == TEXT and not self.is_template(node):
                slot = self.slots[node]
                self.weight[node] = (
                    (slot.chars - slot.link_chars) / slot.pages / self.uses[slot]
                )
            if node not in self.furniture:
                self.weight[self.parent[node]] += self.weight[node]

    def find_furniture(self) -> Iterator[Term]:
        article_nodes = set()
        prose_article_nodes = set()
        comments = set()
        for node in self.terms[1:]:
            if not node.children:
                continue
            parent = self.parent[node]
            if (
                parent in article_nodes
                or _ARTICLE.search(node.key)
                or node.tag in ("main", "section")
            ):
                article_nodes.add(node)
            # Treat a nested article as a comment if the outer article has its own paragraphs.
            if node.tag == "article" and parent in prose_article_nodes:
                comments.add(node)
            elif parent in prose_article_nodes or (
                node.tag == "article" and _has_own_paragraph(node)
            ):
                prose_article_nodes.add(node)
            if node in comments or self.is_marked(node, parent in article_nodes):
                yield node
                if _COMMENT.search(node.key):
                    comments.add(node)
        for node in reversed(self.terms):
            if node.children and comments.issuperset(node.children):
                comments.add(node)
            yield from _find_boilerplate_sections(node, comments)

    def is_marked(self, node: Term, in_article: bool) -> bool:
        """Check for boilerplate markup. Article and section headers hold titles, so are exempt."""
        tag, *names = node.key.split()
        if tag in _BOILERPLATE_TAGS:
            return True
        if not in_article and _HEADER.search(node.key):
            if not all(child.tag in _SUBHEADING_TAGS for child in node.children):
                return tag not in _SUBHEADING_TAGS
        return any(
            self.is_telling(name, node)
            for name in names
            if not name.startswith(_STATE_PREFIXES)
        )

    def is_telling(self, name: str, node: Term) -> bool:
        """Return whether a name indicates boilerplate rather than a topic like "side effects"."""
        if name in _BOILERPLATE_ROLES:
            return True
        if _EXACT_BOILERPLATE.fullmatch(name):
            is_ambiguous = name.startswith("#") and _matches_heading(name, node)
        elif _LIKELY_BOILERPLATE.search(name):
            is_ambiguous = _matches_heading(name, node)
        elif is_ambiguous := bool(_POSSIBLE_BOILERPLATE.search(name)):
            self.doubtful.add(node)
        else:
            return False
        prose_weights = (
            descendant.tag in _PROSE_TAGS and self.weight[descendant]
            for descendant in walk(node)
        )
        return not (is_ambiguous and (node.tag in _HEADING_TAGS or any(prose_weights)))

    def find_title(self) -> Term | None:
        """Find an ``h1`` whose text varies across pages, which rules out the site name.

        A heading seen on only one page also qualifies, unless it is inside a header. If several
        qualify, return the first with the fewest boilerplate ancestors.
        """
        path_states = {self.page: (0, False)}
        candidates = []
        for node in self.terms[1:]:
            if (state := path_states.get(self.parent[node])) is None:
                continue
            is_header = bool(_HEADER.search(node.key))
            if node.tag == "h1":
                slots = (
                    self.slots[block] for block in node.children if block.key == TEXT
                )
                if any(
                    slot.digest is None or (slot.pages == 1 and not state[1])
                    for slot in slots
                ):
                    candidates.append(node)
            elif node.tag in _CONTAINER_TAGS or node.tag in ("header", "hgroup"):
                is_boilerplate = node in self.furniture and not is_header
                path_states[node] = state[0] + is_boilerplate, state[1] or is_header
        return min(
            candidates,
            key=lambda title: path_states[self.parent[title]][0],
            default=None,
        )

    def is_frame(self, node: Term) -> bool:
        """Return whether a node is a form or column layout with both boilerplate and body text."""
        return (
            bool(_LAYOUT_CONTAINER.search(node.key))
            and not self.furniture.isdisjoint(node.children)
            and any(
                child.tag in _CONTAINER_TAGS for child in self.filled_children(node)
            )
        )

    def filled_children(self, node: Term) -> list[Term]:
        content_children = (
            child for child in node.children if child not in self.furniture
        )
        return [child for child in content_children if self.weight[child]]

    def article(self) -> list[str]:
        if not self.weight[self.page]:
            return []
        content_nodes = list(walk(self.page, self.furniture))
        region = self.marked_article(content_nodes) or self.around_running_text()
        region_nodes = list(walk(region, self.furniture))
        if self.title in content_nodes[: content_nodes.index(region)] and all(
            node.tag != "h1" for node in region_nodes
        ):
            # The title also applies to sibling articles and any lead paragraphs before them.
            roots = [
                n
                for n in self.parent[region].children
                if n is region or n.tag == "article"
            ]
            lead_nodes = content_nodes[
                content_nodes.index(self.title) : content_nodes.index(region)
            ]
            roots += [self.title, *(node for node in lead_nodes if node.tag == "p")]
            selected = {node for root in roots for node in walk(root, self.furniture)}
            region_nodes = [node for node in content_nodes if node in selected]
        return list(self.texts(region_nodes, bool(_ARTICLE.search(region.key))))

    def marked_article(self, content_nodes: list[Term]) -> Term | None:
        """Return the highest-weight node with article markup.

        Teasers use the same markup, but have less text than the subtree containing the title.
        """
        candidates = [
            node
            for node in content_nodes
            if node.children and _ARTICLE.search(node.key)
        ]
        best = max(candidates, key=self.weight.get, default=None)
        best_path = set(self.lineage(best))
        title_branch = list(
            takewhile(lambda node: node not in best_path, self.lineage(self.title))
        )
        if best and title_branch:
            if titled_candidates := set(candidates).intersection(title_branch):
                return max(titled_candidates, key=title_branch.index)
            if (
                self.weight[title_branch[-1]] - self.weight[self.title]
                > self.weight[best]
            ):
                return None
        return best

    def around_running_text(self) -> Term:
        """Find the container of the title and highest-weight slot, expanded to sibling sections."""
        title_path = set(self.lineage(self.title))
        for excluded in (self.furniture | self.doubtful | {self.title}, self.furniture):
            if blocks := [
                n for n in walk(self.page, excluded) if n.key == TEXT and self.weight[n]
            ]:
                break
        best_block = max(
            blocks, key=lambda block: self.weight[block] * self.uses[self.slots[block]]
        )
        if main := next(
            (node for node in self.lineage(best_block) if node.tag == "main"), None
        ):
            return main
        region = previous = None
        for node in self.lineage(best_block):
            if region is None:
                if node.tag in _CONTAINER_TAGS and (
                    node in title_path or not title_path
                ):
                    region = node
            elif siblings := [
                child for child in self.filled_children(node) if child is not previous
            ]:
                if not any(
                    _is_article_continuation(previous, sibling) for sibling in siblings
                ):
                    break
                region = node
            previous = node
        return region

    def texts(self, region_nodes: list[Term], in_article: bool) -> Iterator[str]:
        """Yield the body text, plus any template text that appears within it or labels it."""
        blocks = [node for node in region_nodes if node.key == TEXT]
        body_indices = [
            index for index, block in enumerate(blocks) if self.weight[block]
        ]
        for index, block in enumerate(blocks if body_indices else []):
            slot = self.slots[block]
            parent = self.parent[block]
            within_body = (
                body_indices[0] < index < body_indices[-1] and parent.tag in _PROSE_TAGS
            )
            if in_article and parent.key in _PROSE_TAGS - _SUBHEADING_TAGS:
                include = True
            elif not in_article and 2 * slot.link_chars > slot.chars:
                include = within_body and parent.tag not in ("li", "td")
            else:
                is_eligible_label = parent.tag in _LABEL_TAGS and (
                    in_article or not self.title
                )
                is_leading_label = is_eligible_label and index < body_indices[0]
                include = within_body or is_leading_label or not self.is_template(block)
            if include:
                yield block.text


def _find_boilerplate_sections(node: Term, comments: set[Term]) -> Iterator[Term]:
    """Yield child subheadings that introduce boilerplate, along with their section content."""
    for index, heading in enumerate(node.children):
        if heading.tag not in _SUBHEADING_TAGS:
            continue
        text = _get_leading_text(heading)
        following = node.children[index + 1 : index + 2]
        if comments.intersection(following) and not _is_followed_by_paragraph(
            node, index
        ):
            yield heading
        is_comments = _COMMENTS_HEADING.fullmatch(text)
        if is_comments or _BOILERPLATE_HEADING.fullmatch(text):
            is_container_heading = index == 0 and node.tag in ("div", "section")
            stop_tags = {tag for tag in _HEADING_TAGS if tag <= heading.tag}
            stop_tags |= set() if is_comments else {"p"}
            yield heading
            yield from takewhile(
                lambda n: is_container_heading or n.tag not in stop_tags,
                node.children[index + 1 :],
            )


def _is_followed_by_paragraph(node: Term, index: int) -> bool:
    return any(sibling.key == "p" for sibling in node.children[index + 2 : index + 3])


def _has_own_paragraph(article: Term) -> bool:
    stack = list(article.children)
    while stack:
        if (node := stack.pop()).tag == "p":
            return True
        stack += (
            node.children if node.tag not in ("article", "header", "footer") else []
        )
    return False


def _iter_leading_terms(node: Term) -> Iterator[Term]:
    """Yield a node and its chain of first children, down to its first text block."""
    yield node
    while node.children:
        yield (node := node.children[0])


def _get_leading_text(node: Term) -> str:
    return list(_iter_leading_terms(node))[-1].text


def _matches_heading(name: str, node: Term) -> bool:
    has_heading = any(
        descendant.tag in _HEADING_TAGS for descendant in _iter_leading_terms(node)
    )
    heading_words = re.findall("[a-z]+", _get_leading_text(node).lower())
    return has_heading and set(re.findall("[a-z]+", name)) <= set(heading_words)


def _is_article_continuation(section: Term, sibling: Term) -> bool:
    """Return whether a sibling with body text continues the same article."""
    if sibling.tag not in _CONTAINER_TAGS or section.tag == sibling.tag == "section":
        return True
    signatures = [
        (node.tag, {child.tag for child in node.children})
        for node in (section, sibling)
    ]
    return signatures[0] == signatures[1] or any(
        descendant.tag == "h2" for descendant in _iter_leading_terms(sibling)
    )
