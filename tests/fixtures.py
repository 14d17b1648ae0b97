"""Small invented tables with hand-worked expected results.

All rows below are made up for the tests; none is real data.
"""

import datetime as dt

from reelstats import schemas

RAW_MOVIES_CSV = '''movieId,title,genres
1,Harbor Lights (1995),Comedy|Adventure
2,"Long Winter, The (1972)",Crime|Drama
3,"Say ""When"", Now (2004) ",Drama
4,Untitled Pilot,(no genres listed)
5,Étoile (Star) (2001),Drama||Romance
6,Night Shift (2006-2007),Comedy
7,(1999),Horror
8,Old Reel (0999),War
x9,Bad Id (2000),Drama
10,Twice (1990) (1991),
'''

PREPARED_MOVIES = [
    (1, "Harbor Lights", 1995, ["Comedy", "Adventure"]),
    (2, "Long Winter, The", 1972, ["Crime", "Drama"]),
    (3, 'Say "When", Now', 2004, ["Drama"]),
    (4, "Untitled Pilot", None, []),
    (5, "Étoile (Star)", 2001, ["Drama", "Romance"]),
    (6, "Night Shift (2006-2007)", None, ["Comedy"]),
    (7, "", 1999, ["Horror"]),
    (8, "Old Reel (0999)", 999, ["War"]),
    (10, "Twice (1990)", 1991, []),
]

RAW_RATINGS_CSV = '''userId,movieId,rating,timestamp
1,1,4.0,1697408000
1,2,5.0,1697407999
1,3,3.0,1699000000
1,99,5.0,1699900000
2,1,5.0,1699000000
2,2,4.0,1699100000
2,99,5.0,1699200000
3,1,4.5,1700000500
3,4,2.0,1690000000
4,4,1.0,1699300000
u5,1,4.0,1699000000
5,1,,1699000000
'''

AS_OF = dt.datetime(2023, 11, 14, 22, 13, 20)  # epoch 1700000000

PREPARED_USERS_CSV = '''userId,name,joinDate,country,age,genres
1,Ada,2023-10-15,SE,34,Drama| Comedy
2,,,,,
3,,2023-7-2,US,18,Drama|| |(no genres listed)
'''

TYPED_USERS = [
    (1, "Ada", dt.date(2023, 10, 15), "SE", 34, ["Drama", "Comedy"]),
    (2, "user_2", None, None, None, []),
    (3, "user_3", dt.date(2023, 7, 2), "US", 18, ["Drama", "", "(no genres listed)"]),
]


def rating_docs(spark, rows):
    """A ratings collection from (user, movie, rating, ts, loaded_at) tuples."""
    return spark.createDataFrame(rows, schemas.RATING_DOCS)


def t(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, second)
