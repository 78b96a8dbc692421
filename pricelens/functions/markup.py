"""Find elements in an HTML page. This runs in Python because column expressions can't parse nested tags."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from html import unescape
from html.entities import html5

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Elements that never have content, and the open elements that each start tag implicitly closes.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "p": ("p",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (?=[sS])(?i: script(?=[\s/>]).*?(?:</script\b[^>]*>|\Z)      # a script or a style, with its body
                        | style(?=[\s/>]).*?(?:</style\b[^>]*>|\Z) )
           | (/?[a-zA-Z][^\s/>]*+)                                        # a tag's name
             ( | (?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)++ ) >            # and its attributes, if any
           | !--(?:-?>|.*?(?:--!?>|\Z))                                   # a comment
           | [!?/a-zA-Z][^>]*+>? )                                        # a declaration or a cut-off tag
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_SELF_CLOSING_SUFFIXES = frozenset(("/", " /", '"/', "'/"))
_CHAR_REFERENCE_PATTERN = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)", re.ASCII)
_CLASS_NAME_PATTERN = re.compile(r"\S+", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class Page:
    """An HTML page stored as a flat list of tags. Elements are identified by the index of their start tag.

    Comments, scripts and styles are ignored. An unclosed element extends to the end of its
    parent, or to the end of the page.
    """

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        self._text_before = tokens[0::3]
        self._names = [name and name.lower() for name in tokens[1::3]]
        self._attributes = tokens[2::3]

    def of_class(self, name: str, parent: int | None = None) -> Iterator[int]:
        """Yield the elements with the given CSS class, in document order."""
        exact_class_attr = f' class="{name}"'
        for tag in self._tags(parent):
            raw_attrs = self._attributes[tag]
            if (
                raw_attrs
                and (name in raw_attrs or "&" in raw_attrs)
                and self._names[tag][0] != "/"
            ):
                if (
                    raw_attrs == exact_class_attr
                    or name in _CLASS_NAME_PATTERN.findall(self.attribute(tag, "class"))
                ):
                    yield tag

    def first(self, class_name: str, parent: int | None = None) -> int | None:
        """Return the first element with the given CSS class, or None."""
        return next(self.of_class(class_name, parent), None)

    def named(self, name: str, parent: int) -> list[int]:
        """Return the descendants of ``parent`` with the given tag name, in document order."""
        return [tag for tag in self._tags(parent) if self._names[tag] == name]

    def children(self, parent: int) -> list[int]:
        """Return the direct children of ``parent``."""
        child_tags = []
        for tag in self._tags(parent):
            if tag in self._ends and (
                not child_tags or tag >= self._ends[child_tags[-1]]
            ):
                child_tags.append(tag)
        return child_tags

    def name(self, element: int) -> str:
        """Return the element's lowercase tag name."""
        return self._names[element]

    def attribute(self, element: int, name: str) -> str:
        """Return the decoded attribute value, or an empty string if the attribute is missing."""
        for (
            attr_name,
            double_quoted,
            single_quoted,
            unquoted,
        ) in _ATTRIBUTE_PATTERN.findall(self._attributes[element]):
            if attr_name.lower() == name:
                return _CHAR_REFERENCE_PATTERN.sub(
                    _decode_attribute_reference,
                    double_quoted or single_quoted or unquoted,
                )
        return ""

    def text(self, element: int | None, trim: bool = True) -> str | None:
        """Return the element's text content with character references decoded, or None if ``element`` is None."""
        if element is None:
            return None
        text = "".join(
            map(unescape, self._text_before[element + 1 : self._ends[element] + 1])
        )
        return text.strip(WHITE_SPACE) if trim else text

    def _tags(self, parent: int | None) -> range:
        return (
            range(len(self._names))
            if parent is None
            else range(parent + 1, self._ends[parent])
        )

    @cached_property
    def _ends(self) -> dict[int, int]:
        """Map each element to the index of the tag that closes it."""
        ends = {}
        open_tags = []
        open_names = []
        open_counts = defaultdict(int)
        for tag, name in enumerate(self._names):
            if name is None:
                continue
            if name[0] == "/":
                closing_name = name[1:]
                while open_counts[closing_name]:
                    ends[open_tags.pop()] = tag
                    open_counts[popped_name := open_names.pop()] -= 1
                    if popped_name == closing_name:
                        break
                continue
            while (
                name in IMPLICITLY_CLOSED_BY
                and open_names
                and open_names[-1] in IMPLICITLY_CLOSED_BY[name]
            ):
                ends[open_tags.pop()] = tag
                open_counts[open_names.pop()] -= 1
            if (
                name in VOID_ELEMENTS
                or self._attributes[tag][-2:] in _SELF_CLOSING_SUFFIXES
            ):
                ends[tag] = tag
            else:
                open_tags.append(tag)
                open_names.append(name)
                open_counts[name] += 1
        return ends | dict.fromkeys(open_tags, len(self._names))


def _decode_attribute_reference(found: re.Match) -> str:
    """Decode only numeric references and complete entity names, so that ``&region=`` in a URL is preserved."""
    return unescape(found[0]) if found[1][0] == "#" or found[1] in html5 else found[0]
