"""Small pages, made up to train the page reader: ``data-main`` marks the main text.

``data-main="1"`` holds for an element and all below it, up to an element with ``data-main="0"``.
"""

PROSE = (
    "The old bridge was closed for repairs in spring, and the town got used to the longer way round. "
    "Nobody expected the work to last a year, least of all the people who had planned it."
)
SHORT = "It rained again."
LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About us</a></li></ul>'
PRODUCT = "Save now on garden tools, today only, while stocks last."
REPLY = "I drove there last week and it took me half an hour. Thanks for writing about it!"

PAGES = [
    f"<nav>{LINKS}</nav><div class=ad>{PRODUCT}</div><article data-main=1><h1>Bridge closed</h1><p>{PROSE}</p><p>{SHORT}</p>"
    f"<p>{PROSE}</p></article><footer>&copy; Town News. {SHORT}</footer>",
    f"<header><h1>Town News</h1>{LINKS}</header><main><div class=post-content data-main=1><h2>Bridge closed</h2><p>{PROSE}<br>{SHORT}</p>"
    f"<ul><li>{SHORT}</li><li>{PROSE}</li></ul></div><aside><h3>Most read</h3>{LINKS}<p>{PROSE}</p></aside></main><footer>{LINKS}</footer>",
    f"<div id=menu>{LINKS}</div><div class=cookie-notice><p>We use cookies to improve this site. {SHORT}</p><button>Accept</button></div>"
    f"<div id=content data-main=1><h1>{SHORT}</h1><p>{PROSE}</p><blockquote>{PROSE}</blockquote></div>"
    f"<div id=comments><h3>Comments</h3><p>{REPLY}</p><p>{REPLY}</p></div><div class=footer>Imprint</div>",
    f"<nav>{LINKS}</nav><article data-main=1><h1>{SHORT}</h1><p>{PROSE}</p><div class=advert data-main=0><p>{PRODUCT}</p></div><p>{PROSE}</p>"
    f"<section class=comments data-main=0><h2>Readers say</h2><p>{REPLY}</p><p>{PROSE}</p></section></article>",
    f"<form><label>Search</label><input></form><article data-main=1><p>{SHORT}</p><p>{PROSE}</p><table><tr><td>Length</td><td>120 m</td></tr></table>"
    f"<form data-main=0><p>Sign up for our letter. {PROSE}</p></form></article><div class=sidebar><p>{PROSE}</p>{LINKS}</div>",
    f"<div class=topbar>{LINKS}</div><div data-main=1><h1>Bridge closed</h1><p>{PROSE}</p><p>{PROSE}</p><p>{SHORT}</p></div>"
    f"<div class=related><h4>Related</h4>{LINKS}</div><div class=share>Share this</div><footer><p>{PROSE}</p></footer>",
    f"<nav>{LINKS}</nav><div class=ad>{PROSE}</div><article data-main=1><h1>{PROSE}</h1><p><b>{PROSE}<br><p>{SHORT}</p><p>Of it.</p></article>"
    f"<footer>{PROSE}</footer>",
    f"<div class=banner>{PRODUCT}</div><main data-main=1><h1>{SHORT}</h1><p>{SHORT}</p><aside data-main=0>{PROSE}</aside><p>{SHORT}</p>"
    f"<nav data-main=0>{LINKS}</nav><footer data-main=0>Written by the editors. {SHORT}</footer></main>",
]
