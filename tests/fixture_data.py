"""A small shop drop in which every silver rule rejects at least one row.

All names, emails and amounts are made up for the tests. Categories 1 and
2 differ only by case; 4 and 5 are incomplete and only count when the
categories are kept uncleaned. Orders 1 and 2 average to an exact half
cent, order 3 exceeds 1000 only before rounding, product 105 is rejected
but sold in order 4, and the departments file starts with a header line.
"""

FILES = {
    "categories": """1,10,Cleats
2,10,cleats
3,20,Fishing
4,20,
5,,Golf
,20,Orphan
""",
    "departments": """department_id|department_name
10|Footwear
20|Outdoors
30|
""",
    "customer": """1|Ana|Ruiz|a@example.com|x|1 Main St|Lima|LI|00725
2|Ana|Ruiz|b@example.com|x|2 Main St|Lima|LI|00725
3|Luis||c@example.com|x||||
4||Soto|d@example.com|x||||
5|Eva|Paz||x||||
6|Juan|Gil|f@example.com|||||
|No|Id|g@example.com|x||||
8|Idle|Buyer|h@example.com|x||||
""",
    "products": """100|1|Boot||50.0|
101|2|Shoe||25.0|
102|3|Rod||500.0|
103|4|Mystery||10.0|
104|5|Club||100.0|
105|3|Freebie||0.0|
106||Loose||5.0|
107|3|||5.0|
|3|Ghost||5.0|
""",
    "orders": """1|2013-07-25 00:00:00.0|1|COMPLETE
2|2013-07-25|2|COMPLETE
3|2013-07-26|3|CANCELED
4|2013-10-01|1|CANCELED
5|2014-01-15|4|CANCELED
6|2014-01-15|3|canceled
7|2014-01-16|1|
8|not-a-date|1|CANCELED
9|2014-02-01||COMPLETE
|2014-02-01|1|COMPLETE
""",
    "order_items": """1|1|100|2|100.01|50.0
2|2|101|4|100.00|25.0
3|3|102|2|1000.004|500.0
4|4|102|2|1000.00|500.0
5|4|105|1|0.01|0.01
6|5|102|3|1500.00|500.0
7|5|103|1|10.00|10.0
8|6|104|12|1200.00|100.0
9|8|102|4|2000.00|500.0
10|1|100|0|50.0|50.0
11|1|100|1|-50.0|50.0
12|1|100|1|50.0|0
13||100|1|50.0|50.0
14|1||1|50.0|50.0
|1|100|1|50.0|50.0
""",
}


def write_source_drop(root: str) -> str:
    """Write the files in the restored layout: ``root/entity=<e>/file_name=<e>.csv/``."""
    import os

    for entity, body in FILES.items():
        folder = os.path.join(root, f"entity={entity}", f"file_name={entity}.csv")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-00000.txt"), "w", encoding="utf-8") as fh:
            fh.write(body)
    return root
