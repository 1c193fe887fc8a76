"""Read schemas of the two document collections, as Spark DDL.

Field names, nesting and types follow the fixed layout of the field-survey
document store, including its own spellings (``formUiniqueId``,
``intialAnswer``, ``isReusuable``); a corrected spelling would read nulls.

Two deliberate departures from the store's declared types keep values that a
strict read would lose:

* every ``{"$date": ...}`` payload is read as ``variant``, so that epoch
  milliseconds (a JSON integer), ``{"$numberLong": "..."}`` and ISO-8601 text
  can be told apart (see :func:`docflat.functions.columns.date_value`);
* an answer option's ``_id`` is read as ``variant`` because it comes both as
  ``{"$oid": ...}`` and as a plain string.

Submissions additionally carry their own ``_id``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import ArrayType, StructField, StructType

OID = "struct<`$oid`: string>"
DATE = "struct<`$date`: variant>"
# A document's own id is read as variant: only a JSON string counts as an id.
DOC_ID = "struct<`$oid`: variant>"

# Form document: 78 top-level fields in the store's declared order.
FORM_DDL = f"""
_id {DOC_ID},
formSchedule struct<schedules: array<string>>,
project {OID},
projects array<{OID}>,
isHidden boolean,
projectOrder int,
organisationId {OID},
editable boolean,
saveDataToCollection string,
shortKey string,
masterKey string,
repairImportedQuestion boolean,
generateRunTimeUniqueId boolean,
location boolean,
isPreviewEnabled boolean,
reportedDateOrder int,
surveyorOrder int,
stateOrder int,
districtOrder int,
blockOrder int,
gramPanchayatOrder int,
villageOrder int,
hamletOrder int,
dynamicOrder int,
isVisibleToAll boolean,
isLivelihood boolean,
isMedia boolean,
dynamicData boolean,
expiryDate {DATE},
minAppVersion string,
isActive boolean,
viewSequence string,
restrictedDays array<string>,
duplicateCheckQuestions array<string>,
keyInfoOrders array<string>,
nonBypassableOrders array<string>,
modifiedAtOrder array<string>,
hideAllLabel boolean,
isDynamicCard boolean,
isMaster boolean,
hasCensus boolean,
isOnline boolean,
isDraftDisable boolean,
backgroundVoice boolean,
isDashboardDisable boolean,
isViewOnly boolean,
resetButton boolean,
cardDesign string,
isResourceRepository boolean,
isCustomLabel boolean,
isBulkUploadResponse boolean,
isBulkUploadDraft boolean,
onDemandDownload boolean,
lockConfig array<string>,
formType string,
analysisStatus boolean,
isReferenceData boolean,
mainFormId string,
actions array<string>,
tags array<string>,
formId int,
__v string,
createDynamicOption array<struct<
    childGroup: string,
    optionIdentifier: array<string>,
    conditions: array<string>,
    _id: {OID},
    parentOrder: string,
    formId: int,
    `order`: string>>,
createdAt {DATE},
externalResource array<string>,
fillCount int,
formIcon string,
getDynamicOption array<struct<
    _id: {OID},
    formId: int,
    orderToDisplayIn: string,
    isReusuable: boolean,
    isPrimary: boolean,
    `limit`: int,
    matchWithCreator: boolean,
    filterBy: array<string>,
    conditions: array<string>,
    closedCreator: array<string>,
    closedItself: array<string>,
    showSummary: array<string>,
    dataOrdersMapping: array<struct<_id: {OID}, fromOrder: string, toOrder: string>>>>,
hooks array<string>,
mandatoryModules array<string>,
googleSheet string,
masterConfig array<string>,
copiedFromBackup boolean,
copiedFromBackup2 boolean,
language array<struct<
    _id: {OID},
    title: string,
    buttons: array<string>,
    question: array<struct<
        _id: {OID},
        label: string,
        title: string,
        shortKey: string,
        `order`: string,
        viewSequence: string,
        input_type: string,
        editable: boolean,
        isOtherMaster: boolean,
        isEncrypted: boolean,
        showComment: boolean,
        information: string,
        hint: string,
        min: int,
        max: int,
        pattern: string,
        width: string,
        parent: array<struct<value: string, type: string, `order`: string>>,
        child: array<struct<value: string, type: string, `order`: string>>,
        validation: array<struct<_id: string, value: string, error_msg: string>>,
        answer_option: array<struct<
            _id: variant,
            name: string,
            shortKey: string,
            viewSequence: string,
            visibility: string,
            did: string,
            coordinate: string>>,
        resource_urls: array<string>,
        restrictions: array<struct<
            _id: {OID},
            type: string,
            orders: array<struct<_id: {OID}, `order`: string, value: string>>>>,
        weightage: array<struct<type: string, value: string>>>>>>,
modifiedAt {DATE},
version string,
maskingConfig array<string>
"""

# Submission document: its own _id plus 33 top-level fields in declared order.
_ANSWER = f"array<struct<label: string, textValue: string, value: string, _id: {OID}>>"
SUBMISSION_DDL = f"""
_id {DOC_ID},
appVersion string,
formId int,
formUiniqueId {OID},
language string,
mobileCreatedAt {DATE},
mobileUpdatedAt {DATE},
reportDate {DATE},
transactionId string,
version string,
deviceId {OID},
uniqueId string,
isActive boolean,
createdAt {DATE},
modifiedAt {DATE},
surveyStartAt {DATE},
timeTaken int,
question array<struct<
    input_type: string,
    `order`: string,
    _id: {OID},
    nestedAnswer: array<string>,
    history: array<string>,
    intialAnswer: {_ANSWER},
    answer: {_ANSWER}>>,
backgroundVoice string,
references array<struct<responseId: {OID}, formId: int>>,
location struct<accuracy: string, lat: string, lng: string>,
state {OID},
district {OID},
block {OID},
gramPanchayat {OID},
village string,
hamlet string,
loginId {OID},
organisationId {OID},
project {OID},
partner {OID},
groupResponseId {OID},
parentResponseId {OID},
__v int
"""

# The few fields every line is checked for before anything else is read.
ENVELOPE_FIELDS = ("_id", "modifiedAt", "createdAt")

CORRUPT_COLUMN = "_corrupt_record"


def header_schema(ddl: str, names: Iterable[str]) -> StructType:
    """The envelope fields of a document's schema and its fields of the given names."""
    wanted = {*ENVELOPE_FIELDS, *names}
    return StructType([f for f in StructType.fromDDL(compact(ddl)) if f.name in wanted])


def with_arrays(ddl: str, names: Collection[str] | None) -> str:
    """The schema with only the named arrays of objects, at any level; all of them if ``names`` is null."""

    def kept(kind: StructType) -> StructType:
        fields = []
        for f in kind:
            if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
                if f.name in names:
                    fields.append(StructField(f.name, ArrayType(kept(f.dataType.elementType))))
            else:
                fields.append(f)
        return StructType(fields)

    return ddl if names is None else kept(StructType.fromDDL(compact(ddl))).toDDL()


def compact(ddl: str) -> str:
    """Collapse a multi-line DDL string to one line."""
    return " ".join(ddl.split())


def with_corrupt_column(ddl: str) -> str:
    """The same schema plus the column Spark fills with the text of a bad record."""
    return compact(ddl) + f", {CORRUPT_COLUMN} string"
