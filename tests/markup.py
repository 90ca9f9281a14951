"""Slow, simple reference implementation of HTML element selection, used to verify the page parsing jobs."""

from __future__ import annotations

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("document")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.stack[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.stack]:
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            SubElement(self.stack[-1], "#text").text = data


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.stack[0]


def find(
    roots: list[Element],
    tag: str | None = None,
    class_name: str | None = None,
    **attributes,
) -> list[Element]:
    """Return the matching descendants of ``roots``, deduplicated and in document order."""
    descendants = dict.fromkeys(
        element for root in roots for child in root for element in child.iter(tag)
    )
    return [
        element
        for element in descendants
        if (not class_name or class_name in element.get("class", "").split())
        and all(
            element.get(name.replace("_", "-")) == value
            for name, value in attributes.items()
        )
    ]


def texts(elements: list[Element]) -> list[str]:
    return ["".join(element.itertext()) for element in elements]
