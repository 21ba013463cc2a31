"""Fixed vocabulary of the application's data: event URLs, staff markers,
object kinds, platform codes, display texts and scorecard metric names.

Everything here is a default; report functions take these as parameters so a
deployment with other staff domains or URLs can override them.
"""

from __future__ import annotations

# Request-log URLs that define event types.
LOGIN_URL = "api/company/auth/login"
SESSION_URL = "api/company/auth/me"
NOTICE_URL = "api/company/get_information_list"
DOWNLOAD_URL = "api/company/record_download_native_app"

# Vendor staff are recognised by their e-mail domain or by a tag in their name.
STAFF_EMAIL_DOMAIN = "@staff.vendorhost.example"
STAFF_EMAIL_HOST = "staff.vendorhost.example"
STAFF_NAME_TAG = "[STAFF]"

# The five kinds of user-created objects, in report order.
OBJECT_KINDS = ("marker", "machine", "measurement", "simulation", "pipe")
# Kinds shown in the access snapshot and weekly trend (pipes are left out there).
SNAPSHOT_KINDS = ("marker", "machine", "measurement", "simulation")

# Client platform codes: the two decoded everywhere, and the two extra native clients.
PLATFORM_NAMES = {1: "web", 2: "app"}
PLATFORM_NAMES_EXTENDED = {1: "web", 2: "app", 3: "iOS", 4: "Windows"}
UNKNOWN_PLATFORM = "unknown"

# Audit-trail texts: plant and area name prefixes, and the text for a missing name.
PLANT_NAME_PREFIX = "プラント名: "
AREA_NAME_PREFIX = "エリア名: "
NAME_NOT_FOUND = "未取得"

# Clock shift applied by the shifted reports, in hours.
CLOCK_SHIFT_HOURS = -9

# Scorecard metric names in output order (metric_order = position + 1).
SCORECARD_METRICS = (
    "users_total",
    "users_new",
    "daily_avg",
    "daily_mom_pct",
    "weekly_avg",
    "weekly_mom_pct",
    "monthly_users",
    "monthly_mom_pct",
    "marker_total",
    "marker_new",
    "machine_total",
    "machine_new",
    "measurement_total",
    "measurement_new",
    "simulation_total",
    "simulation_new",
    "pipe_total",
    "pipe_new",
    "app_downloads",
    "total_area",
    "captured_area",
    "captured_share",
    "dwell_time",
)

# The same metrics as the handed-out scorecard names them.
SCORECARD_ITEMS = (
    "ユーザー登録数（合計）", "新規登録ユーザー数", "日間平均ログイン人数", "日間平均ログイン人数（前月比）",
    "週間平均ログイン", "週間平均ログイン（前月比）", "月間ログイン人数", "月間ログイン人数（前月比）",
    "マーカー数（合計）", "新規マーカー数", "機番登録数（合計）", "新規機番登録数", "測長数（合計）", "新規測長数",
    "空間シミュレーション数（合計）", "新規空間シミュレーション数", "配管登録数（合計）", "新規配管登録数",
    "アプリDL数", "全体面積", "撮影面積", "撮影面積割合", "滞在時間",
)
