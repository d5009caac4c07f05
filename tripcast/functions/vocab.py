"""Fixed value lists and settings of the travel-destination feature preset.

These are the business rules of the preset, written out as plain text in
the order they were defined. Operators take them as arguments; only the
preset (``tripcast.plans``) binds them.
"""

# Recency cutoff: users first active before this day are not modelled.
RECENCY_CUTOFF = "2013-07-01"

# Age rules: flag bounds, repair bounds, the sentinel age and the base year
# used to turn a birth year into an age.
AGE_FLAG_LOW = 14
AGE_FLAG_HIGH = 87
AGE_SENTINEL = 105
AGE_BIRTH_YEAR_FLAG = 2013
AGE_REPAIR_LOW = 14
AGE_REPAIR_HIGH = 90
AGE_BIRTH_YEAR_LOW = 1900
AGE_BIRTH_YEAR_HIGH = 2013
AGE_BASE_YEAR = 2014

# Gender recode: the unknown marker becomes OTHER.
GENDER_UNKNOWN = "-unknown-"
GENDER_REPLACEMENT = "OTHER"

# Membership flags over signup app and first device type.
MOBILE_APPS = ["iOS", "Android"]
APPLE_DEVICES = ["iPad", "iPhone", "Mac Desktop"]
IOS_DEVICES = ["iPad", "iPhone"]
TABLET_DEVICES = ["iPad", "Android Tablet"]

# Typical signup method x signup flow combinations.
TYPICAL_SIGNUP_FLOWS = [
    (["google", "weibo"], 12),
    (["basic", "facebook"], 0),
]

# Typical signup app x first device type combinations.
TYPICAL_APP_DEVICES = [
    ("Android", ["Android Phone"]),
    ("iOS", ["iPhone"]),
    ("Web", ["Android Tablet", "Desktop (Other)", "iPad", "Mac Desktop", "Other/Unknown",
             "SmartPhone (Other)", "Windows Desktop"]),
]

# Substrings searched for (case-sensitive) in the first device type.
DEVICE_PATTERNS = {"device_desktop": "Desktop", "device_android": "Android", "device_phone": "Phone"}

# Browser families: each family name with the variants folded into it.
BROWSER_FAMILIES = [
    ("Safari", ["Apple Mail", "Mobile Safari"]),
    ("Chrome", ["Chrome Mobile", "Chromium"]),
    ("IE", ["IE Mobile", "Outlook 2007"]),
    ("Firefox", ["Mobile Firefox", "Mozilla"]),
    ("Opera", ["Opera Mini", "Opera Mobile"]),
]

# Unknown browser marker and the device x folded-browser allow-list.
BROWSER_UNKNOWN = "-unknown-"
TYPICAL_DEVICE_BROWSERS = [
    ("Android Phone", ["Chrome", "Android Browser"]),
    ("Android Tablet", ["IE", "Android Browser"]),
    ("iPad", ["Safari"]),
    ("iPhone", ["Safari"]),
]

# Calendar rules: weekday numbers (Sunday = 1) counted as weekend in the
# preset, which are Friday and Saturday, and the months of the unlabelled
# users' season.
PRESET_WEEKEND_DAYS = [6, 7]
SEASON_MONTHS = [7, 8, 9]

# Rare-level pooling: share of users below which a level is rare, the pooled
# level, and the level given to nulls that survive pooling.
RARE_SHARE = 0.001
RARE_TOKEN = "Z_RARE"
NULL_TOKEN = "NA"

# Activity shares. Each entry: output column, log column, values. An
# equality share has one value; a set share lists several.
ACTION_TYPE_EQUALS = [
    ("type_view", "view"),
    ("type_data", "data"),
    ("type_click", "click"),
    ("type_null", ""),
    ("type_unk", "-unknown-"),
    ("type_submit", "submit"),
    ("type_message", "message_post"),
    ("type_request", "booking_request"),
]
ACTION_TYPE_SETS = [
    ("type_active", ["booking_request", "booking_response", "message_post", "modify",
                     "partner_callback", "submit"]),
    ("type_passive", ["click", "data", "view"]),
]
ACTION_EQUALS = [
    ("action_plans", "travel_plans_current"),
    ("action_book", "book"),
    ("action_apply_coupon", "apply_coupon_click"),
    ("action_ask_q", "ask_question"),
    ("action_respond", "respond"),
    ("action_apply_reservation", "apply_reservation"),
    ("action_requested", "requested"),
    ("action_update", "update"),
    ("action_search", "search"),
    ("action_social_connections", "social_connections"),
    ("action_complete_status", "complete_status"),
    ("action_pending", "pending"),
    ("action_travel_plans_current", "travel_plans_current"),
    ("action_reviews", "reviews"),
    ("action_active", "active"),
    ("action_manage_listing", "manage_listing"),
    ("action_identity", "identity"),
    ("action_verify", "verify"),
    ("action_personalize", "personalize"),
]
ACTION_CONTAINS = [
    ("action_translate", "translate"),
    ("action_message_host", "message_to_host"),
]
ACTION_SETS = [
    ("action_ndf_high", ["host_summary", "uptodate", "manage_listing", "phone_verification_modal",
                         "set_user", "recommend"]),
    ("action_ndf_low", ["message_to_host_focus", "phone_verification_success", "slideshow",
                        "message_to_host_change", "agree_terms_check", "12", "pending", "change",
                        "complete_status", "ajax_price_and_availability", "itinerary", "requested",
                        "receipt", "guest_booked_elsewhere", "email_itinerary_colorbox",
                        "add_guests"]),
    ("action_ndf_very_low", ["receipt", "guest_booked_elsewhere", "email_itinerary_colorbox",
                             "add_guests"]),
]
DETAIL_EQUALS = [
    ("detail_contact_host", "contact_host"),
    ("detail_p5", "p5"),
    ("detail_update_listing", "update_listing"),
    ("detail_message_thread", "message_thread"),
    ("detail_your_trips", "your_trips"),
    ("detail_listing_reviews", "listing_reviews"),
    ("detail_post_checkout_action", "post_checkout_action"),
    ("detail_create_phone_numbers", "create_phone_numbers"),
]
DETAIL_CONTAINS = [
    ("detail_listing", "list"),
]
DETAIL_SETS = [
    ("detail_ndf_low", ["at_checkpoint", "message_to_host_focus", "phone_verification_success",
                        "message_to_host_change", "change_or_alter", "alteration_field",
                        "guest_itinerary", "pending", "p5", "post_checkout_action",
                        "guest_receipt"]),
]
DEVICE_EQUALS = [
    ("device_iphone", "iPhone"),
    ("device_mac", "Mac Desktop"),
    ("device_androidapp", "Android App Unknown Phone/Tablet"),
    ("device_androidphone", "Android Phone"),
    ("device_windows", "Windows Desktop"),
    ("device_ipodtouch", "iPodtouch"),
    ("device_ipad", "iPad Tablet"),
    ("device_unk", "-unknown-"),
]

# Boosted-tree settings of the destination model.
MODEL_SETTINGS = {
    "eta": 0.3,
    "max_depth": 6,
    "min_child_weight": 20.0,
    "subsample": 0.95,
    "colsample_bytree": 1.0,
    "gamma": 0.0,
    "reg_lambda": 1.0,
    "num_rounds": 21,
    "seed": 101,
}
TOP_K = 5
MODEL_VERSION = "destinations-1"
