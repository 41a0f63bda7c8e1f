"""spokewise: retail analytics for a multi-store bicycle retailer, built on Spark.

The package loads the retailer's raw tables (or its legacy SQL dump text),
cleans them, and answers the business questions as lazy DataFrames:
revenue trends, category and product performance, customer RFM segments,
retention, discounts, staff and store performance, fulfillment, order
status mix, stock risk and geography.  Every analysis is a plain
DataFrame-to-DataFrame function over a :class:`~spokewise.schemas.Tables`
bundle, so Catalyst sees one declarative plan per question.
"""

from spokewise.schemas import Tables

__all__ = ["Tables"]
