"""Hand-sized inputs built by the tests. All rows are made up for the tests."""

from __future__ import annotations

from cragline import schemas

ROUTES = [
    (1, "arete", "red wall > utah", 3.0, "sport", "5.10", 1, 80.0, 38.5, -109.5, "clean", 10),
    (2, "corner", "red wall > utah", 4.0, "trad, sport", "5.1", 2, 150.0, 38.5, -109.5, "mixed", 4),
    (3, "roof", "blue cave > chile > international", 2.0, "trad", "5.10", 1, 60.0, -33.5, -70.5, "steep", 7),
    (4, "slab", "blue cave > chile > international", 1.0, "Sport", "5.9", 1, 40.0, -33.25, -70.5, "thin", 2),
    (5, "crack", "international wall > ohio", 2.5, "trad", "5.9", 3, 300.0, 40.0, -83.0, "long", 5),
    (6, "bloc", "line rock > ecuador > international", 0.5, "boulder", "v2", 1, 12.0, 0.0, -78.5, "short", 1),
    (7, "spire", "grey peak > spain > international", 3.5, "sport", "5.9", 4, 420.0, 42.5, 0.5, "airy", 9),
]

GEAR = [
    (1, "acme", "cam", 5.0, "solid"),
    (2, "acme", "cam", 4.0, "good"),
    (3, "bolt", "cam", 1.0, "other maker"),
    (4, "bolt", "rope", 4.5, "supple"),
    (5, "crux", "rope", 3.5, "stiff"),
    (6, "acme", None, 2.0, "no model"),
]

FORUM = [
    (1, "shoes", 1, 0, "which pair", "Jan 2019", "Mar 1, 2020", 1),
    (2, "shoes", 1, 1, "tight ones", "May 2018", "Mar 1, 2020", 3),
    (3, "shoes", 1, 2, "loose ones", "Jul 2017", "Mar 2, 2020", 0),
    (4, "shoes", 2, 0, "top of page two", "Feb 2016", "Mar 3, 2020", 9),
    (5, "shoes", 2, 1, "still going", "Jan 2019", "2020-03-04 10:15", 1),
    (6, "ropes", 1, 0, "what length", "Sep 2015", "Apr 1, 2020 · 09:30pm", 6),
    (7, "ropes", 1, 1, "seventy", "May 2018", "Apr 2, 2020", 2),
    (8, "shoes", 1, 0, "same title again", "Jan 2020", "May 1, 2020", 5),
    (9, "shoes", 1, 1, "reply to second thread", "Jul 2017", "May 2, 2020", 0),
    (10, "chalk", 1, 0, "unliked", "Nov 2014", "Jun 1, 2020", 0),
    (11, "chalk", 1, 1, "agreed", "Feb 2016", "Jun 2, 2020", 1),
    (12, "tents", 1, 1, "orphan", "Mar 2013", "Jul 1, 2020", 4),
    (13, "helmets", 1, 0, "no replies", "Aug 2012", "not a date", 8),
]

USERS = [(1, "ada", "pw1", True), (2, "bo", "pw2", False)]

SIGNUPS = [(1, "bo", "x", None), (2, "cy", "y", None), (3, "cy", "z", None), (4, "Ada", "w", None)]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.EXPORTS[name])
