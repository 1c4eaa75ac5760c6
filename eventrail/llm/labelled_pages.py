"""Labelled blocks of made-up web pages: (markup, True for main text), in page order.

Each row's markup holds one block of text. The rows of a page together are its body.
"""

WORDS = "the river rose over night and the old bridge stayed closed until the water fell again "

LABELLED_PAGES = [
    [("<header><div class='logo'>The Daily Example</div>", False),
     ("<nav><ul><li><a href='/'>Home</a></li>", False),
     ("<li><a href='/world'>World news</a></li>", False),
     ("<li><a href='/sport'>Sport</a></li></ul></nav></header>", False),
     ("<article><h1>Bridge closed after flood</h1>", True),
     (f"<p>{WORDS * 4}</p>", True),
     (f"<p>{WORDS * 2} <a href='/r'>river report</a></p>", True),
     ("<p>Again.</p>", True),
     (f"<p>{WORDS}</p></article>", True),
     ("<aside><h3>Most read</h3>", False),
     ("<p><a href='/1'>Ten bridges to see before they close</a></p></aside>", False),
     (f"<div class='comments'><p>I crossed it yesterday. {WORDS * 6}</p>", False),
     ("<p>Same here</p></div>", False),
     (f"<div class='related'><p>{WORDS * 5}</p></div>", False),
     ("<footer>All rights reserved</footer>", False)],
    [(f"<div class='cookie-notice'>We use cookies to improve this site and to count visits {WORDS * 4}</div>", False),
     ("<div class='cookie-notice'>Accept</div>", False),
     ("<div class='ad'>Buy new boots for the wet season today</div>", False),
     ("<main><h1>Boots</h1>", True),
     ("<p>Short.</p>", True),
     ("<p>See <a href='/x'>the list of all boots that we tested</a></p>", True),
     (f"<p>{WORDS}</p></main>", True),
     ("<form><label>Your mail address</label>", False),
     ("<p>Send me the newsletter every week</p></form>", False),
     ("<footer><a href='/imprint'>Imprint</a></footer>", False)],
    [("<div><a href='/'>Home</a> <a href='/a'>About</a> <a href='/c'>Contact</a></div>", False),
     ("<div>Monday edition</div>", False),
     ("<div>Search</div>", False),
     ("<h1>How the water fell</h1>", True),
     (f"<div>{WORDS * 3}</div>", True),
     ("<div>It took nine days to fall</div>", True),
     (f"<div>{WORDS * 2}</div>", True),
     ("<div><a href='/n1'>Next story: the long way round the lake</a></div>", False),
     ("<div><a href='/n2'>Older stories</a></div>", False),
     ("<div>Copyright Example Press</div>", False),
     ("<div>All rights reserved</div>", False)],
    [("<table><tr><td><a href='/1'>Index</a></td>", False),
     ("<td><a href='/2'>Archive of all letters</a></td></tr></table>", False),
     (f"<p>{WORDS * 5}</p>", True),
     (f"<p>{WORDS}</p>", True),
     ("<p>With thanks to all who helped</p>", True),
     (f"<p>{WORDS * 3}</p>", True),
     ("<p><a href='/top'>Back to top</a></p>", False),
     ("<p>Page 3 of 7</p>", False),
     ("<p>Printed on a Monday</p>", False)],
    [("<nav><a href='/'>Start</a></nav>", False),
     ("<div class='sidebar'>About the author of these pages and what they like</div>", False),
     (f"<article><p>{WORDS * 2}</p>", True),
     (f"<div class='advert'>{WORDS}</div>", False),
     ("<ul><li>nine days of rain</li>", True),
     ("<li>one bridge</li></ul>", True),
     (f"<p>{WORDS}</p>", True),
     ("<ul><li><a href='/t'>Tweet</a></li>", False),
     ("<li><a href='/s'>Share this page</a></li></ul></article>", False),
     (f"<section id='comments'><p>{WORDS * 3}</p></section>", False),
     (f"<footer><p>{WORDS}</p></footer>", False)],
    [("<body class='single has-sidebar'><nav class='main-nav'><a href='/'>Home</a></nav>", False),
     ("<div class='layout with-sidebar'><article class='post comments-open'><h1>Nine days of rain</h1>", True),
     (f"<p>{WORDS * 2}</p>", True),
     ("<p>It fell.</p></article>", True),
     (f"<div class='comments-area'><article class='comment'><p>{WORDS * 2}</p></article></div>", False),
     (f"<div class='widget sidebar'><p>{WORDS}</p></div></div></body>", False)],
    [("<article><h1>Closed</h1>", True),
     (f"<p>{WORDS * 3}</p>", True),
     ("<p><a href='/n'>Next post</a></p></article>", False),
     ("<footer>Example Press</footer>", False)],
    [("<article><div><a href='/a'>Weather</a> <a href='/b'>Rivers and lakes</a></div>", False),
     ("<h2>Rain</h2>", True),
     (f"<p>{WORDS}</p>", True),
     ("<p>Tags: <a href='/r'>rain</a> <a href='/f'>flood</a> <a href='/w'>water</a></p></article>", False)],
    [("<article><p>Closed today</p></article>", True)],
    [("<nav><a href='/'>Home</a></nav>", False),
     ("<article><h1>Note</h1></article>", True),
     ("<footer>Example Press</footer>", False)],
    [("<main><p><a href='/new'>We have moved</a></p></main>", True)],
    [("<div>Loading</div>", False)],
    [("<nav><a href='/'>Home</a></nav>", False)],
]
