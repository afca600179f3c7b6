"""Category, payment and refund codes, and the English labels used for them in reports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift import schemas
from cartsift.functions.expressions import nested_literal
from cartsift.functions.frames import literal_table

OTHER = "Other"
OTHER_CODE = "其他"

# Maps each major category to its minor categories. Used when a shop has no taxonomy table.
DEFAULT_TAXONOMY = {
    "电子产品": (
        "智能手机",
        "平板电脑",
        "笔记本电脑",
        "游戏机",
        "智能手表",
        "耳机",
        "相机",
        "摄像机",
        "音响",
    ),
    "汽车用品": ("汽车装饰", "车载电子"),
    "服装用品": (
        "上衣",
        "裤子",
        "裙子",
        "外套",
        "内衣",
        "帽子",
        "围巾",
        "手套",
        "鞋子",
    ),
    "食品": ("零食", "饮料", "米面", "蛋奶", "水果", "蔬菜", "肉类", "水产", "调味品"),
    "家居用品": ("厨具", "卫浴用品", "床上用品", "家具"),
    "母婴用品": ("玩具", "益智玩具", "婴儿用品", "儿童课外读物"),
    "办公用品": ("办公用品", "文具", "模型"),
    "运动用品": ("健身器材", "户外装备"),
}


@dataclass(frozen=True)
class Labels:
    """Code-to-label mappings for major categories, payment methods and refund statuses. Codes must match exactly."""

    category: Mapping[str, str]
    payment: Mapping[str, str]
    refund: Mapping[str, str]

    @classmethod
    def from_table(cls, labels_df: DataFrame) -> "Labels":
        """Collect a ``(code, kind, label)`` table. Labels become report column names, so query planning needs them."""
        rows = labels_df.select("code", "kind", "label").collect()
        kinds = ("category", "payment", "refund")
        return cls(
            *(
                {row.code: row.label for row in rows if row.kind == kind}
                for kind in kinds
            )
        )

    @property
    def categories(self) -> list[str]:
        """The distinct category labels, sorted."""
        return sorted(set(self.category.values()))

    @property
    def categories_and_other(self) -> list[str]:
        """All labels that :meth:`category_of` can return, sorted."""
        return sorted({*self.category.values(), OTHER})

    @property
    def payments(self) -> list[str]:
        """The distinct payment labels, sorted."""
        return sorted(set(self.payment.values()))

    @property
    def refunds(self) -> list[str]:
        """The distinct refund labels, sorted."""
        return sorted(set(self.refund.values()))

    def category_of(self, code: Column | str) -> Column:
        """Map a major category code to its label, defaulting to ``Other`` for null or unmapped codes."""
        return F.coalesce(map_codes(code, self.category), F.lit(OTHER))

    def payment_of(self, code: Column | str) -> Column:
        """Map a payment method code to its label, defaulting to ``Other`` for null or unmapped codes."""
        return F.coalesce(map_codes(code, self.payment), F.lit(OTHER))

    def refund_of(self, code: Column | str) -> Column:
        """Map a payment status to its refund label, or to null if it is not a refund."""
        return map_codes(code, self.refund)


# Maps each code to its English label. Used when a shop has no label table.
DEFAULT_LABELS = Labels(
    category={
        "电子产品": "Electronics",
        "汽车用品": "Automotive",
        "服装用品": "Apparel",
        "食品": "Food",
        "家居用品": "Home",
        "母婴用品": "Baby",
        "办公用品": "Office",
        "运动用品": "Sports",
    },
    payment={
        "现金": "Cash",
        "支付宝": "Alipay",
        "信用卡": "CreditCard",
        "银联": "UnionPay",
        "储蓄卡": "DebitCard",
        "微信支付": "WeChatPay",
        "云闪付": "CloudPay",
    },
    refund={"已退款": "FullRefund", "部分退款": "PartialRefund"},
)


def map_codes(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a string column in ``mapping``; unmapped values become null."""
    return F.try_element_at(nested_literal(dict(mapping), "map<string, string>"), code)


def default_taxonomy(spark: SparkSession) -> DataFrame:
    """Return :data:`DEFAULT_TAXONOMY` as an ``(entry_no, category, major_category)`` DataFrame."""
    pairs = [
        (minor, major) for major, minors in DEFAULT_TAXONOMY.items() for minor in minors
    ]
    return literal_table(
        spark,
        [(entry_no, *pair) for entry_no, pair in enumerate(pairs, 1)],
        schemas.TAXONOMY_ENTRY_SCHEMA,
    )
