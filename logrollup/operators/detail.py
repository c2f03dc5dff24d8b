"""Detail views: one output row per raw row, with the dashboards' column names.

Detail views keep rows without a valid time (their time column is NULL);
only rollups drop them. Column names are flat with literal dots,
``aws.<family>.<field>``, because the dashboards address them that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.functions.columns import epoch_millis_text, epoch_seconds, iso_text, path

_VPC_BASE = [
    # (output name, raw field, type, default)
    ("aws.vpc.srcport", "srcPort", "bigint", 0),
    ("aws.vpc.srcaddr", "srcAddr", "string", "0.0.0.0"),
    ("aws.vpc.src-interface_uid", "interfaceId", "string", "Unknown"),
    ("aws.vpc.dstport", "dstPort", "bigint", 0),
    ("aws.vpc.dstaddr", "dstAddr", "string", "0.0.0.0"),
    ("aws.vpc.packets", "packets", "bigint", 0),
    ("aws.vpc.bytes", "bytes", "bigint", 0),
]
_VPC_STATUS = [
    ("aws.vpc.status_code", "logStatus", "string", "Unknown"),
    ("aws.vpc.action", "action", "string", "Unknown"),
    ("aws.vpc.account-id", "accountId", "string", "Unknown"),
]
_VPC_PROTOCOL = [
    ("aws.vpc.version", "version", "bigint", 0),
    ("aws.vpc.connection.protocol_num", "protocol", "string", "Unknown"),
]
# Placement and routing fields of the extended flow table.
_VPC_EXTENDED = [
    ("aws.vpc.pkt-src-aws-service", "pkt_src_aws_service", "string", "Unknown"),
    ("aws.vpc.src-vpc_uid", "vpc_id", "string", "Unknown"),
    ("aws.vpc.src-instance_uid", "instance_id", "string", "Unknown"),
    ("aws.vpc.src-subnet_uid", "subnet_id", "string", "Unknown"),
    ("aws.vpc.pkt-dst-aws-service", "pkt_dst_aws_service", "string", "Unknown"),
    ("aws.vpc.flow-direction", "flow_direction", "string", "Unknown"),
    ("aws.vpc.type_name", "type", "string", "Unknown"),
    ("aws.vpc.traffic_path", "traffic_path", "bigint", 0),
    ("aws.vpc.az_id", "az_id", "string", "Unknown"),
    ("aws.vpc.region", "region", "string", "Unknown"),
    ("aws.vpc.sublocation_type", "sublocation_type", "string", "Unknown"),
    ("aws.vpc.connection.tcp_flags", "tcp_flags", "string", "0"),
    ("aws.vpc.sublocation_id", "sublocation_id", "string", "Unknown"),
]


def _defaulted(spec):
    # Cast first, then default: a NULL number never meets a text default.
    return [F.coalesce(F.col(src).try_cast(t), F.lit(d).cast(t)).alias(name) for name, src, t, d in spec]


def vpc_detail(df: DataFrame, level: str = "basic") -> DataFrame:
    """Flow detail view.

    ``basic``: 14 columns with defaults (numbers 0, addresses 0.0.0.0, other
    text 'Unknown'); ``protocol`` adds the version and protocol number (16);
    ``extended`` adds 13 placement and routing fields of the extended table.
    """
    start = epoch_seconds(F.col("start"))
    cols = _defaulted(_VPC_BASE) + [
        start.alias("@timestamp"), start.alias("start_time"), start.alias("interval_start_time"),
        epoch_seconds(F.col("end")).alias("end_time"),
    ]
    status = _defaulted(_VPC_STATUS)
    if level == "basic":
        return df.select(*cols, *status)
    if level not in ("protocol", "extended"):
        raise ValueError("level must be 'basic', 'protocol' or 'extended'")
    cols += [status[0], _defaulted(_VPC_PROTOCOL[:1])[0], status[1],
             _defaulted(_VPC_PROTOCOL[1:])[0], status[2]]
    if level == "extended":
        cols += _defaulted(_VPC_EXTENDED)
    return df.select(*cols)


_WAF_FIELDS = [
    ("formatVersion", "formatVersion"), ("webaclId", "webaclId"),
    ("terminatingRuleId", "terminatingRuleId"), ("terminatingRuleType", "terminatingRuleType"),
    ("action", "action"), ("httpSourceName", "httpSourceName"), ("httpSourceId", "httpSourceId"),
    ("ruleGroupList", "ruleGroupList"), ("rateBasedRuleList", "rateBasedRuleList"),
    ("nonTerminatingMatchingRules", "nonTerminatingMatchingRules"),
    ("requestHeadersInserted", "requestHeadersInserted"), ("responseCodeSent", "responseCodeSent"),
    ("httpRequest.country", "httpRequest.country"), ("httpRequest.httpMethod", "httpRequest.httpMethod"),
    ("httpRequest.uri", "httpRequest.uri"), ("httpRequest.clientIp", "httpRequest.clientIp"),
    ("labels", "labels"), ("captchaResponse", "captchaResponse"),
    ("challengeResponse", "challengeResponse"), ("ja3Fingerprint", "ja3Fingerprint"),
]


def waf_detail(df: DataFrame) -> DataFrame:
    """Web firewall detail view: 21 columns, no defaults; rule lists pass through."""
    return df.select(
        epoch_millis_text(F.col("timestamp")).alias("@timestamp"),
        *[path(src).alias("aws.waf." + name) for name, src in _WAF_FIELDS],
    )


_CT_FIELDS = [
    ("userIdentity.type", "userIdentity.type"), ("userIdentity.arn", "userIdentity.arn"),
    ("userIdentity.invokedBy", "userIdentity.invokedBy"), ("eventVersion", "eventVersion"),
    None,
    ("eventSource", "eventSource"), ("eventName", "eventName"), ("eventCategory", "eventCategory"),
    ("eventType", "eventType"), ("eventId", "eventID"), ("awsRegion", "awsRegion"),
    ("sourceIPAddress", "sourceIPAddress"), ("userAgent", "userAgent"),
    ("requestParameter", "requestParameters"), ("responseElements", "responseElements"),
    ("requestId", "requestID"), ("resources", "resources"), ("readOnly", "readOnly"),
    ("recipientAccountId", "recipientAccountId"), ("sharedEventId", "sharedEventID"),
]

_ISSUER = "userIdentity.sessionContext.sessionIssuer."
_CT_WIDE = [
    ("userIdentity.type", "userIdentity.type"), ("userIdentity.principalId", "userIdentity.principalId"),
    ("userIdentity.arn", "userIdentity.arn"), ("userIdentity.accountId", "userIdentity.accountId"),
    ("userIdentity.invokedBy", "userIdentity.invokedBy"), ("userIdentity.accessKeyId", "userIdentity.accessKeyId"),
    ("userIdentity.userName", "userIdentity.userName"),
    ("userIdentity.sessionContext.attributes.mfaAuthenticated",
     "userIdentity.sessionContext.attributes.mfaAuthenticated"),
    "creationDate",
    (_ISSUER + "type", _ISSUER + "type"), (_ISSUER + "principalId", _ISSUER + "principalId"),
    (_ISSUER + "arn", _ISSUER + "arn"), (_ISSUER + "accountId", _ISSUER + "accountId"),
    (_ISSUER + "userName", _ISSUER + "userName"),
    ("userIdentity.sessionContext.ec2RoleDelivery", "userIdentity.sessionContext.ec2RoleDelivery"),
    ("eventVersion", "eventVersion"),
    None,
    ("eventSource", "eventSource"), ("eventName", "eventName"), ("eventCategory", "eventCategory"),
    ("eventType", "eventType"), ("eventId", "eventID"), ("awsRegion", "awsRegion"),
    ("sourceIPAddress", "sourceIPAddress"), ("userAgent", "userAgent"), ("errorCode", "errorCode"),
    ("errorMessage", "errorMessage"), ("requestParameter", "requestParameters"),
    ("responseElements", "responseElements"), ("additionalEventData", "additionalEventData"),
    ("requestId", "requestID"), ("resources", "resources"), ("apiVersion", "apiVersion"),
    ("readOnly", "readOnly"), ("recipientAccountId", "recipientAccountId"),
    ("serviceEventDetails", "serviceEventDetails"), ("sharedEventId", "sharedEventID"),
    ("vpcEndpointId", "vpcEndpointId"), ("tlsDetails.tls_version", "tlsDetails.tlsVersion"),
    ("tlsDetails.cipher_suite", "tlsDetails.cipherSuite"),
    ("tlsDetails.client_provided_host_header", "tlsDetails.clientProvidedHostHeader"),
]


def cloudtrail_detail(df: DataFrame, wide: bool = False) -> DataFrame:
    """Audit detail view: 20 columns, or 41 with ``wide`` (issuer, MFA, session time, errors, TLS)."""
    cols = []
    for entry in (_CT_WIDE if wide else _CT_FIELDS):
        if entry is None:
            cols.append(iso_text(F.col("eventTime")).alias("@timestamp"))
        elif entry == "creationDate":
            cols.append(iso_text(path("userIdentity.sessionContext.attributes.creationDate")).alias(
                "aws.cloudtrail.userIdentity.sessionContext.attributes.creationDate"))
        else:
            name, src = entry
            cols.append(path(src).alias("aws.cloudtrail." + name))
    return df.select(*cols)
