"""Locate a page's main content after removing boilerplate identified by its markup and its host's template."""

from collections import Counter, defaultdict
from collections.abc import Container, Mapping

from foldwise.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIKELY,
    PARAGRAPH_TAGS,
    PLAIN,
    TEXT_NODE_TAG,
    Node,
)

HEADLINE_WEIGHT = 3
# Elements that label the content after them, so their text is kept even if it is identical on every page of the host.
LABEL_TAGS = HEADING_TAGS - {"h1"} | {"th", "td", "dt", "caption", "summary"}
# Elements that can hold a single comment in a thread, and the maximum length of a comment's byline in characters.
RECORD_TAGS = frozenset("div article section li".split())
MAX_BYLINE_LENGTH = 60


class PageOutline:
    """A page's DOM tree pruned of boilerplate, link lists, template ``constants`` and comment ``threads``.

    ``threads`` maps the role of each thread's comment records to the role of their parent element.
    For each node, tracks the remaining ``children``, their ``prose`` length in characters and their number of ``titles``.
    """

    def __init__(
        self,
        nodes: list[Node],
        constants: Container[int] = (),
        threads: Mapping[int, int] | None = None,
    ):
        self.nodes = nodes
        self.constants = constants
        threads = threads or {}
        pruned = self._measure(threads, spared=())
        # Name-based pruning must not drop the article. If only headings remain, restore the likely boilerplate
        # element after the title that has the most prose.
        if self.titles[0] and self.prose[0] == self.in_headings[0]:
            after_title = [
                idx
                for idx in pruned
                if idx > self.runs(0)[0] and self.prose[idx] > self.in_headings[idx]
            ]
            if after_title:
                self._measure(
                    threads,
                    spared=self._path(max(after_title, key=self.prose.__getitem__)),
                )

    def _measure(self, threads: Mapping[int, int], spared: Container[int]) -> list[int]:
        """Aggregate node statistics bottom-up and return the indices of nodes pruned as likely boilerplate."""
        nodes = self.nodes
        pruned = []
        container_roles = set(threads.values())
        thread_containers = (
            {idx for idx, node in enumerate(nodes) if node.role in container_roles}
            if container_roles
            else set()
        )
        prose, own_prose, in_headings, headlines, titles, link_chars, n_text_nodes = (
            [0] * len(nodes) for _ in range(7)
        )
        self.prose, self.own_prose, self.in_headings = prose, own_prose, in_headings
        self.headlines, self.titles = headlines, titles
        self.children: list[list[int]] = [[] for _ in nodes]
        total_prose = sum([node.n_chars - node.n_link_chars for node in nodes])
        for idx in range(len(nodes) - 1, 0, -1):
            node, parent = nodes[idx], nodes[idx].parent
            if node.tag == TEXT_NODE_TAG:
                prose[idx], link_chars[idx], n_text_nodes[idx] = (
                    node.n_chars - node.n_link_chars,
                    node.n_link_chars,
                    1,
                )
                if (tag := nodes[parent].tag) in HEADING_TAGS:
                    in_headings[idx], headlines[idx], titles[idx] = (
                        prose[idx],
                        tag == "h1",
                        tag <= "h2",
                    )
                if node.role in self.constants:
                    continue
            elif node.role in threads or (
                idx in thread_containers and self._is_bare(idx)
            ):
                thread_containers.add(parent)
                continue
            # A form or flagged container that wraps the whole article is not boilerplate.
            elif node.mark > (LIKELY if idx in spared else PLAIN) and not (
                headlines[idx] and 2 * prose[idx] > total_prose
            ):
                pruned += [idx] * (node.mark == LIKELY)
                continue
            elif (
                link_chars[idx] > 2 * prose[idx]
                and node.tag not in PARAGRAPH_TAGS
                and not headlines[idx]
            ):
                continue
            self.children[parent].append(idx)
            prose[parent] += prose[idx]
            link_chars[parent] += link_chars[idx]
            n_text_nodes[parent] += n_text_nodes[idx]
            if in_headings[idx] or titles[idx]:
                for totals in (in_headings, headlines, titles):
                    totals[parent] += totals[idx]
            if node.tag not in CONTAINER_TAGS or (
                n_text_nodes[idx] == 1 and not node.is_named
            ):
                own_prose[parent] += prose[idx]
        return pruned

    def _is_bare(self, idx: int) -> bool:
        """Return whether an element's remaining content is no more than a comment thread's header."""
        return (
            not self.headlines[idx]
            and self.prose[idx] - self.in_headings[idx] <= MAX_BYLINE_LENGTH
        )

    def _path(self, idx: int) -> set[int]:
        path = {idx}
        while idx:
            path.add(idx := self.nodes[idx].parent)
        return path

    def main_element(self) -> int:
        """Return the index of the main content element. Descends from the root while one child holds most of the prose
        and the entire headline, stopping at an article or at an element that directly contains paragraphs.
        """
        idx = 0
        while (
            self.nodes[idx].tag != "article"
            and 4 * self.own_prose[idx] < self.prose[idx]
        ):
            role_counts = Counter(
                self.nodes[child].role for child in self.children[idx]
            )
            child = max(self.children[idx], key=self._weight)
            is_layout = (
                self.nodes[child].tag in CONTAINER_TAGS
                and role_counts[self.nodes[child].role] == 1
            )
            is_below_headline = not self.titles[child] and any(
                self.nodes[sibling].tag == "h1" for sibling in self.children[idx]
            )
            if (
                not is_layout
                or is_below_headline
                or self._weight(child) <= self.prose[idx] - self.prose[child]
            ):
                break
            idx = child
        return idx

    def _weight(self, idx: int) -> int:
        is_boosted = self.headlines[idx] or self.nodes[idx].tag in ("article", "main")
        return self.prose[idx] * (HEADLINE_WEIGHT if is_boosted else 1)

    def runs(self, idx: int) -> list[int]:
        """Return the indices of the remaining text nodes under an element, in document order."""
        text_indices, stack = [], [idx]
        while stack:
            idx = stack.pop()
            stack += self.children[idx]
            if self.nodes[idx].tag == TEXT_NODE_TAG:
                text_indices.append(idx)
        return text_indices

    def blocks(self, element_idx: int) -> list[str]:
        """Return the text of each node in `runs`, along with any constant template labels that directly precede it."""
        nodes = self.nodes
        text_indices = set(self.runs(element_idx))
        blocks = []
        labels = []
        for idx in range(element_idx, max(text_indices, default=-1) + 1):
            if idx in text_indices:
                blocks += [*labels, nodes[idx].text]
                labels = []
            elif (node := nodes[idx]).tag == TEXT_NODE_TAG:
                parent = nodes[node.parent]
                is_label = (
                    parent.tag in LABEL_TAGS
                    and not parent.mark
                    and not nodes[parent.parent].mark
                )
                labels = (
                    [*labels, node.text]
                    if is_label and node.role in self.constants
                    else []
                )
        return blocks

    def threads(self, repeating_roles: Container[int]) -> dict[int, int]:
        """Detect which repeating template elements are comments on this page, and map their roles to their parents' roles.

        Comments follow the article's last paragraph and have no subheadings. Either each has a byline next to its
        text, or they are in a separate container and have less prose than the article.
        """
        nodes = self.nodes
        records_by_role = defaultdict(list)
        for idx, node in enumerate(nodes):
            if (
                node.role in repeating_roles
                and node.tag in RECORD_TAGS
                and self.prose[idx]
            ):
                records_by_role[node.role].append(idx)
        text_indices = self.runs(0) if records_by_role else []
        title_idx = next((idx for idx in text_indices if self.titles[idx]), 0)
        paragraphs = [
            idx for idx in text_indices if idx > title_idx and not self.in_headings[idx]
        ]
        first_records = [
            nodes[records[0]]
            for records in records_by_role.values()
            if self._is_thread(records, paragraphs)
        ]
        return {record.role: nodes[record.parent].role for record in first_records}

    def _is_thread(self, records: list[int], paragraphs: list[int]) -> bool:
        nodes = self.nodes
        preceding = [idx for idx in paragraphs if idx < records[0]]
        record_text_nodes = [
            [nodes[idx] for idx in self.runs(record)] for record in records
        ]
        if not preceding or any(
            nodes[node.parent].tag in ("h1", "h2", "h3")
            for text_nodes in record_text_nodes
            for node in text_nodes
        ):
            return False
        longest = nodes[max(preceding, key=self.prose.__getitem__)]
        body = nodes[longest.parent]
        article_continues = any(
            nodes[nodes[idx].parent].role == body.role
            for idx in paragraphs
            if idx > records[0]
        )
        if article_continues or longest.n_chars <= MAX_BYLINE_LENGTH:
            return False
        if all(
            self._has_byline(record, text_nodes)
            for record, text_nodes in zip(records, record_text_nodes)
        ):
            return True
        has_own_container = nodes[records[0]].tag != "li" and nodes[
            records[0]
        ].parent not in self._path(longest.parent)
        return has_own_container and sum(self.prose[idx] for idx in records) < sum(
            self.prose[idx] for idx in preceding
        )

    def _has_byline(self, record: int, text_nodes: list[Node]) -> bool:
        """Return whether a record starts or ends with a short, non-template line (possibly a link) next to a longer text."""
        first = next(
            self.nodes[idx]
            for idx in range(record, len(self.nodes))
            if self.nodes[idx].tag == TEXT_NODE_TAG
        )
        longest = max(text_nodes, key=lambda node: node.n_chars)
        return any(
            node.n_chars <= MAX_BYLINE_LENGTH and node.role not in self.constants
            for node in (first, text_nodes[-1])
            if self.nodes[node.parent].role != self.nodes[longest.parent].role
        )
