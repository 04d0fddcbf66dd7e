"""Declared schemas and constraints of the chat service's tables.

Every table is read with the schema declared here; nothing is inferred. The v4 specs
also carry the column rules (NOT NULL, length, enum, UUID form), unique keys and
foreign keys that the integrity jobs enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()
L = T.LongType()
I = T.IntegerType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


USERS = _struct(("id", S), ("name", S), ("email", S), ("password", S), ("image_url", S),
                ("created_at", TS), ("updated_at", TS))
CHATS = _struct(("id", S), ("type", S), ("name", S), ("created_at", TS), ("updated_at", TS))
CHAT_MEMBERS = _struct(("id", S), ("conversation_id", S), ("user_id", S), ("last_read_message_id", S),
                       ("created_at", TS), ("updated_at", TS))
MESSAGES = _struct(("id", S), ("conversation_id", S), ("sender_id", S), ("content", S), ("is_edited", B),
                   ("is_deleted", B), ("created_at", TS), ("updated_at", TS))
CHATS_V3 = _struct(("id", S), ("user1_id", S), ("user2_id", S), ("created_at", TS), ("updated_at", TS))
MESSAGES_V3 = _struct(("id", S), ("conversation_id", S), ("sender_id", S), ("content", S), ("is_read", B),
                      ("created_at", TS), ("updated_at", TS))
API_CALLS = _struct(("seq", L), ("ts", TS), ("route", S), ("name", S), ("email", S), ("password", S),
                    ("authorization", S))
REQUESTS = _struct(("request_id", S), ("method", S), ("base_url", S), ("path", S),
                   ("query", T.MapType(S, S, True)), ("content_type", S), ("ip", S), ("status", I),
                   ("status_message", S), ("res_content_type", S), ("start_time", L), ("end_time", L))
DB_STATEMENTS = _struct(("ts", TS), ("request_id", S), ("query", S), ("params", T.ArrayType(S, True)))
FAILURES = _struct(("ts", TS), ("request_id", S), ("kind", S), ("path", S), ("code", I), ("message", S),
                   ("error", S), ("module", S), ("method", S))
USER_CHANGES = _struct(("change_id", L), ("user_id", S), ("op", S), ("set_columns", T.ArrayType(S, True)),
                       ("name", S), ("email", S), ("image_url", S), ("changed_at", TS))
CALL_REQUESTS = _struct(("seq", L), ("request_id", S))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "chats": CHATS,
    "chat_members": CHAT_MEMBERS,
    "messages": MESSAGES,
    "chats_v3": CHATS_V3,
    "messages_v3": MESSAGES_V3,
    "api_calls": API_CALLS,
    "requests": REQUESTS,
    "db_statements": DB_STATEMENTS,
    "failures": FAILURES,
    "user_changes": USER_CHANGES,
    "call_requests": CALL_REQUESTS,
}

# Routes of the three account calls.
REGISTER_ROUTE = "/api/users/register"
LOGIN_ROUTE = "/api/users/login"
ME_ROUTE = "/api/users/me"

# Fields each captured call route takes.
ROUTE_FIELDS = {
    REGISTER_ROUTE: ["name", "email", "password"],
    LOGIN_ROUTE: ["email", "password"],
    ME_ROUTE: ["authorization"],
}

# The canonical text form of a UUID, as the database stores it.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Values allowed by the conversation type enum.
CONVERSATION_TYPES = ("direct", "group")

# varchar(255) columns.
MAX_VARCHAR = 255


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class UniqueKey:
    name: str
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """Column rules of one current-schema table."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...]
    max_length: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def uuid_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.name == "id" or f.name.endswith("_id"))


# Current (v4) tables, keyed by the name of the table they are stored as.
V4_SPECS: dict[str, TableSpec] = {
    "users": TableSpec("users", USERS, ("id", "name", "email", "password", "created_at", "updated_at"),
                       max_length=("name", "email")),
    "chats": TableSpec("chats", CHATS, ("id", "type", "created_at", "updated_at"), max_length=("name",),
                       enums={"type": CONVERSATION_TYPES}),
    "chat_members": TableSpec("chat_members", CHAT_MEMBERS,
                              ("id", "conversation_id", "user_id", "created_at", "updated_at")),
    "messages": TableSpec("messages", MESSAGES, tuple(f.name for f in MESSAGES.fields)),
}

# Primary keys and unique constraints of the current schema, with the database's names.
V4_UNIQUE_KEYS: tuple[UniqueKey, ...] = (
    UniqueKey("users_pkey", "users", ("id",)),
    UniqueKey("users_email_unique", "users", ("email",)),
    UniqueKey("conversations_pkey", "chats", ("id",)),
    UniqueKey("conversation_member_pkey", "chat_members", ("id",)),
    UniqueKey("unique_member_per_conversation", "chat_members", ("conversation_id", "user_id")),
    UniqueKey("messages_pkey", "messages", ("id",)),
)

# Foreign keys of the current schema, with the database's names.
FK_MESSAGE_CONVERSATION = "messages_conversationId_conversations_id_fkey"
FK_MESSAGE_SENDER = "messages_senderId_users_id_fkey"
FK_MEMBER_CONVERSATION = "conversation_member_conversation_id_conversations_id_fkey"
FK_MEMBER_USER = "conversation_member_user_id_users_id_fkey"
FK_MEMBER_LAST_READ = "conversation_member_last_read_message_id_messages_id_fkey"

V4_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey(FK_MESSAGE_CONVERSATION, "messages", "conversation_id", "chats"),
    ForeignKey(FK_MESSAGE_SENDER, "messages", "sender_id", "users"),
    ForeignKey(FK_MEMBER_CONVERSATION, "chat_members", "conversation_id", "chats"),
    ForeignKey(FK_MEMBER_USER, "chat_members", "user_id", "users"),
    ForeignKey(FK_MEMBER_LAST_READ, "chat_members", "last_read_message_id", "messages"),
)

# Foreign keys of schema v3, where a conversation is an ordered user pair.
V3_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("conversations_user1_id_users_id_fkey", "chats_v3", "user1_id", "users"),
    ForeignKey("conversations_user2_id_users_id_fkey", "chats_v3", "user2_id", "users"),
    ForeignKey(FK_MESSAGE_CONVERSATION, "messages_v3", "conversation_id", "chats_v3"),
    ForeignKey(FK_MESSAGE_SENDER, "messages_v3", "sender_id", "users"),
)

V3_PAIR_KEY = UniqueKey("unique_conversation_pair", "chats_v3", ("user1_id", "user2_id"))

# Names under which the migrated tables are written, as the v4 database names them.
V4_TABLE_NAMES = {"users": "users", "chats": "conversations", "messages": "messages",
                  "chat_members": "conversation_member"}
