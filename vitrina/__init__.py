"""vitrina: retail listing analytics on Spark.

Saved listing pages become product cards and cleaned offers; offers are classified with
rule packs kept as data, folded into one current document per product, and analysed for
price changes, genuine offers, cross-store comparison and roll-ups.
"""
